"""Ingest and registration stopped at every write and run again, on inputs made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import DataFrameWriter

from tabprofile.plans import ingest

NOW = dt.datetime(2026, 1, 1)
CATALOG = [(7, "a.csv", "s7.csv", "text/csv", 3)]
UPLOADS = [(3, "dir/a.csv", b"a,b\n1,2\n"), (5, "b.csv", b'a\n"open\n'), (9, "c.txt", b"a\n"), (12, "c.csv", b""), (15, "a.csv", b"a,b\n1,2\n")]
REQUESTS = [(2, "x.csv", "text/csv", 5), (4, None, "text/csv", 5), (6, "x.csv", "text/csv", 5), (8, "y" * 300, "text/csv", None)]


def _ingest(spark, area):
    uploads = spark.createDataFrame([(i, NOW, n, "text/csv", c) for i, n, c in UPLOADS], "upload_id long, received_at timestamp, filename string, content_type string, content binary")
    outcomes = ingest.ingest_uploads(uploads, spark.createDataFrame(CATALOG, ingest.CATALOG_SCHEMA), spark.createDataFrame([], ingest.STORE_SCHEMA), area)
    checked = ingest.record_readability(uploads, area)
    return [sorted(map(tuple, t.collect()), key=repr) for t in (outcomes, checked, ingest.catalog_entries(spark, area))]


def _register(spark, area):
    requests = spark.createDataFrame([(i, NOW, *r) for i, *r in REQUESTS], "request_id long, received_at timestamp, original_filename string, content_type string, size_bytes long")
    outcomes = ingest.register_datasets(requests, spark.createDataFrame(CATALOG, ingest.CATALOG_SCHEMA), area)
    return [sorted(map(tuple, t.collect()), key=repr) for t in (outcomes, ingest.read_or_empty(spark, f"{area}/catalog", ingest.CATALOG_SCHEMA))]


@pytest.mark.parametrize("job", [_ingest, _register])
def test_a_stop_at_any_write_changes_nothing(spark, tmp_path, monkeypatch, job):
    write, left = DataFrameWriter.parquet, [10**6]

    def stopping(writer, *args, **kwargs):
        left[0] -= 1
        if left[0] < 0:
            raise KeyboardInterrupt
        return write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", stopping)
    whole = job(spark, str(tmp_path / "whole"))
    writes = 10**6 - left[0]
    assert writes >= 3 and job(spark, str(tmp_path / "whole")) == whole
    for done in range(writes):
        left[0] = done
        with pytest.raises(KeyboardInterrupt):
            job(spark, str(tmp_path / f"after-{done}"))
        left[0] = 10**6
        assert job(spark, str(tmp_path / f"after-{done}")) == whole, done


def test_entries_tell_whether_their_file_is_readable(spark, tmp_path):
    _, checked, entries = _ingest(spark, str(tmp_path))
    assert {(r[0], r[2], r[3]) for r in checked} == {(3, True, None), (5, False, "CSV file could not be parsed"), (15, True, None)}
    assert sorted((e[2], e[5], e[6]) for e in entries) == [("a.csv", True, None), ("a.csv", True, None), ("b.csv", False, "CSV file could not be parsed")]


def test_registration_outcomes(spark, tmp_path):
    outcomes, entries = _register(spark, str(tmp_path))
    assert len(outcomes) == 4 and [(e[1], e[2], e[4]) for e in entries] == [("x.csv", None, 5)] * 2
    assert len({e[0] for e in entries}) == 2 and min(e[0] for e in entries) > 7
