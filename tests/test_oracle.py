"""The Spark jobs against their DuckDB reference SQL on the sf0.01 tables."""

import math
import os

import duckdb
import pytest

from tabprofile.plans import catalog, revenue_export, uploads
from tabprofile.plans import catalog_sql, revenue_export_sql

CASES = [
    (revenue_export.table_shape, revenue_export_sql.TABLE_SHAPE_SQL),
    (revenue_export.missing_counts, revenue_export_sql.MISSING_COUNTS_SQL),
    (revenue_export.numeric_range, revenue_export_sql.NUMERIC_RANGE_SQL),
    (revenue_export.numeric_mean, revenue_export_sql.NUMERIC_MEAN_SQL),
    (revenue_export.numeric_quartiles, revenue_export_sql.NUMERIC_QUARTILES_SQL),
    (revenue_export.duplicate_rows, revenue_export_sql.DUPLICATE_ROWS_SQL),
    (catalog.list_catalog, catalog_sql.LIST_CATALOG_SQL),
    (uploads.file_size_check, catalog_sql.FILE_SIZE_CHECK_SQL),
    (catalog.orphan_stored_files, catalog_sql.ORPHAN_STORED_FILES_SQL),
    (catalog.lookup_datasets, catalog_sql.LOOKUP_DATASETS_SQL),
    (catalog.resolve_profile_requests, catalog_sql.RESOLVE_PROFILE_REQUESTS_SQL),
]

TABLES = ["revenue_records", "uploads", "dataset_catalog", "stored_files", "profile_requests", "register_requests"]


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else v
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.fixture(scope="module")
def duck(sf001):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(sf001, t)}.parquet')")
    return con


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, duck, job, sql):
    got = _rows(job(spark, sf001).collect())
    want = _rows(duck.execute(sql).fetchall())
    assert len(got) == len(want)
    for g, w in zip(got, want):
        for a, b in zip(g, w):
            if isinstance(a, float) and isinstance(b, float):
                assert a == pytest.approx(b, rel=1e-12, abs=0.0100001)
            else:
                assert a == b
