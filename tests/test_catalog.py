"""Admission, catalog lookups and ingest on small tables built here."""

import datetime as dt

from tabprofile.plans import catalog as C
from tabprofile.plans import ingest
from tabprofile.plans.uploads import admission

T0 = dt.datetime(2026, 1, 1)


def test_admission_rules(spark):
    rows = [
        (1, T0, "notes.txt", "text/plain", b"x" * 22),
        (2, T0, "empty.csv", "text/csv", b""),
        (3, T0, "A.CSV", "text/csv", b"a\n1\n"),
        (4, T0, "../x.csv", "application/csv", b"a\n"),
        (5, T0, ".csv", "text/csv", b"a\n"),
        (6, T0, None, "text/csv", b"a\n"),
        (7, T0, "dir/", "text/csv", b"a\n"),
        (11, T0, "/", "text/csv", b"a\n"),
        (8, T0, "ok.csv", "text/csv; charset=utf-8", b"a\n"),
        (9, T0, "big.csv", "text/csv", b"x" * 11),
        (10, T0, "y" * 252 + ".csv", "text/csv", b"a\n"),
    ]
    df = spark.createDataFrame(rows, "upload_id bigint, received_at timestamp, filename string, content_type string, content binary")
    out = {r["upload_id"]: r for r in admission(df, limit=10).collect()}
    assert out[1]["error"] == "Only CSV files are allowed"
    assert out[2]["error"] == "CSV file is empty"
    assert out[3]["accepted"] and out[4]["original_filename"] == "x.csv" and out[4]["accepted"]
    assert out[5]["error"] == "Only CSV files are allowed"
    assert out[6]["error"] == out[11]["error"] == "A filename is required"
    assert out[7]["original_filename"] == "dir" and out[7]["error"] == "Only CSV files are allowed"
    assert out[8]["error"] == "Invalid CSV content type"
    assert out[9]["error"] == "File exceeds the maximum allowed size"
    assert out[10]["error"] == "Filename exceeds 255 characters"


def _catalog(spark):
    return spark.createDataFrame(
        [(1, "customers.csv", "s1.csv", "text/csv", 10), (2, "metadata.csv", None, "text/csv", 100),
         (3, "gone.csv", "s3.csv", "text/csv", 5), (4, "dup.csv", "s1.csv", "text/csv", 10)],
        "id bigint, original_filename string, stored_filename string, content_type string, size_bytes bigint",
    )


def test_resolve_and_integrity(spark):
    stored = spark.createDataFrame([("s1.csv", T0, b"a\n1\n"), ("orphan.csv", T0, b"a\n")],
                                   "stored_filename string, modified_at timestamp, content binary")
    reqs = spark.createDataFrame([(1, T0, 1), (1, T0, 1), (2, T0, 2), (3, T0, 3), (4, T0, 999)],
                                 "request_id bigint, requested_at timestamp, dataset_id bigint")
    out = {r["request_id"]: r["error"] for r in C.resolve(reqs, _catalog(spark), stored).collect()}
    assert out == {1: None, 2: "Dataset has no uploaded file", 3: "Dataset file not found", 4: "Dataset not found"}
    checks = sorted((r["id"], r["failed_check"]) for r in C.integrity(_catalog(spark), stored).collect())
    assert checks == [(1, "stored_filename_repeated"), (3, "stored_file_missing"), (4, "stored_filename_repeated")]
    assert [r["stored_filename"] for r in C.orphans(stored, _catalog(spark)).collect()] == ["orphan.csv"]


def test_ingest_is_idempotent(spark, tmp_path):
    rows = [(10, T0, "customers.csv", "text/csv", b"customer_id,name\n1,Alice\n"),
            (11, T0, "notes.txt", "text/plain", b"hello"),
            (12, T0, "customers.csv", "text/csv", b"customer_id,name\n1,Alice\n")]
    up = spark.createDataFrame(rows, "upload_id bigint, received_at timestamp, filename string, content_type string, content binary")
    store = spark.createDataFrame([], ingest.STORE_SCHEMA)
    area = str(tmp_path / "area")
    first = sorted(ingest.ingest_uploads(up, _catalog(spark), store, area).collect())
    again = sorted(ingest.ingest_uploads(up, _catalog(spark), store, area).collect())
    assert first == again
    accepted = [r for r in first if r["accepted"]]
    assert [r["dataset_id"] for r in accepted] == [5, 7]
    assert all(len(r["stored_filename"]) == 36 for r in accepted)
    assert spark.read.parquet(area + "/catalog").count() == 2
    assert spark.read.parquet(area + "/store").count() == 2
    assert spark.read.parquet(area + "/quarantine").count() == 1
