"""Reference SQL for the catalog and admission jobs, written for DuckDB.

Test oracles stating what each job of the same name returns over the tables
registered as views under their names.
"""

LIST_CATALOG_SQL = """
SELECT id, original_filename, content_type, size_bytes FROM dataset_catalog
"""

FILE_SIZE_CHECK_SQL = """
SELECT upload_id, CAST(octet_length(content) AS BIGINT) AS size_bytes,
       octet_length(content) <= 10485760 AND octet_length(content) > 0 AS within_limit,
       CASE WHEN octet_length(content) > 10485760 THEN 'File exceeds the maximum allowed size'
            WHEN octet_length(content) = 0 THEN 'CSV file is empty' END AS error
FROM uploads
"""

ORPHAN_STORED_FILES_SQL = """
SELECT s.stored_filename, s.modified_at, CAST(octet_length(s.content) AS BIGINT) AS size_bytes
FROM stored_files s
WHERE NOT EXISTS (SELECT 1 FROM dataset_catalog c WHERE c.stored_filename = s.stored_filename)
"""

LOOKUP_DATASETS_SQL = """
SELECT r.dataset_id, c.original_filename, c.content_type, c.size_bytes,
       CASE WHEN c.id IS NULL THEN 'Dataset not found' END AS error
FROM (SELECT DISTINCT dataset_id FROM profile_requests) r
LEFT JOIN dataset_catalog c ON c.id = r.dataset_id
"""

RESOLVE_PROFILE_REQUESTS_SQL = """
SELECT r.request_id, r.dataset_id, r.requested_at, c.stored_filename,
       c.id IS NOT NULL AND c.stored_filename IS NOT NULL AND s.stored_filename IS NOT NULL AS ready,
       CASE WHEN c.id IS NULL THEN 'Dataset not found'
            WHEN c.stored_filename IS NULL THEN 'Dataset has no uploaded file'
            WHEN s.stored_filename IS NULL THEN 'Dataset file not found' END AS error
FROM (SELECT DISTINCT request_id, dataset_id, requested_at FROM profile_requests) r
LEFT JOIN dataset_catalog c ON c.id = r.dataset_id
LEFT JOIN (SELECT stored_filename FROM stored_files) s ON s.stored_filename = c.stored_filename
"""
