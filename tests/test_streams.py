"""Streaming jobs over tables made up for the tests, arriving file by file."""

import datetime as dt


from tabprofile.plans import ledger
from tabprofile.plans.table_profile import TableProfiler
from tabprofile.streaming import jobs


def test_live_segments_hold_every_batch_once(monkeypatch):
    monkeypatch.setattr(jobs, "MERGED", 3)
    assert jobs.live_segments(0) == [] and jobs.live_segments(17) == [(9, 8), (3, 11), (3, 14), (1, 15), (1, 16)]
    for n in range(60):
        assert sorted(i for width, last in jobs.live_segments(n) for i in range(last - width + 1, last + 1)) == list(range(n))


def test_incremental_profiles_equal_profiles_of_all_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(jobs, "MERGED", 2)
    plain = jobs.stream_table
    monkeypatch.setattr(jobs, "stream_table", lambda *args: plain(*args, files_per_batch=1))
    table, schema = f"{tmp_path}/revenue_records.parquet", "a long, b double, c string"
    for n, more in enumerate((3, 2)):  # three files, then a restart with two more
        for i in range(more):
            rows = [(j % 7, float(j % 5) if j % 4 else None, "x" * (j % 3)) for j in range(10 * i, 10 * i + 15 + n)]
            spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(table)
        whole = TableProfiler(spark.read.parquet(table))
        assert jobs.incremental_quality_report(spark, str(tmp_path)).collect() == whole.quality_report().collect()
    assert jobs.incremental_column_profile(spark, str(tmp_path)).collect() == whole.column_profile().orderBy("position").collect()


def test_a_replayed_batch_replaces_its_segments(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(jobs, "MERGED", 2)
    batches = [spark.createDataFrame([(i // 2, "x")] * (i + 1), "a long, b string") for i in range(4)]
    for i in (0, 1, 1, 2, 3, 3):
        jobs.add_segment(batches[i], i, str(tmp_path))
    groups = jobs._read_segments(spark, str(tmp_path), jobs.live_segments(4))
    assert sorted(tuple(r) for r in groups.collect()) == [(0, "x", 3), (1, "x", 7)]


def test_a_ledger_reads_only_the_ranges_of_a_batch(spark, tmp_path):
    path, schema = str(tmp_path / "ledger"), "id long, note string"
    entries = spark.createDataFrame([(-5, "a"), (3, "b"), (2_500_000, "c"), (9_000_000, "d")], schema)
    assert ledger.read_near(entries, "id", path, schema).count() == 0
    ledger.append(entries, "id", path)
    near = ledger.read_near(entries.where("id between 0 and 2600000"), "id", path, schema)
    assert sorted(r["note"] for r in near.collect()) == ["b", "c"] and len(near.inputFiles()) >= 2
    assert "PartitionFilters: [isnotnull(part" in near._jdf.queryExecution().toString()
    assert ledger.read_near(entries.limit(0), "id", path, schema).count() == 0
    assert ledger.read_all(spark, path, schema).count() == 4


def test_requests_are_resolved_once(spark, tmp_path):
    now = dt.datetime(2026, 1, 1)
    spark.createDataFrame([(1, "a.csv", "s1.csv", "text/csv", 3), (2, "b.csv", None, "text/csv", 3)], "id long, original_filename string, stored_filename string, content_type string, size_bytes long").write.parquet(f"{tmp_path}/dataset_catalog.parquet")
    spark.createDataFrame([("s1.csv", now, bytearray(b"a\n1\n"))], "stored_filename string, modified_at timestamp, content binary").write.parquet(f"{tmp_path}/stored_files.parquet")
    for rows in ([(10, 1, now), (11, 2, now), (12, 3, now)], [(10, 1, now), (2_000_000, 1, now)]):
        spark.createDataFrame(rows, "request_id long, dataset_id long, requested_at timestamp").write.mode("append").parquet(f"{tmp_path}/profile_requests.parquet")
        got = jobs.resolve_profile_requests_stream(spark, str(tmp_path)).collect()
    assert sorted((r["request_id"], r["ready"]) for r in got) == [(10, True), (11, False), (12, False), (2_000_000, True)]
