"""Cases at the edges of typing, naming, empty inputs and lost state."""

import datetime
import os
import time

import pytest

from tabprofile.functions import names as N
from tabprofile.operators import columns as colops
from tabprofile.plans import catalog, ingest
from tabprofile.plans import stored_files as S
from tabprofile.plans.table_profile import TableProfiler
from tabprofile.sources.csv_text import unique_names
from tabprofile.streaming import jobs
from pyspark.sql import functions as F

T0 = datetime.datetime(2026, 1, 1)


def _files(spark, *contents):
    rows = [(f"f{i}.csv", bytearray(c)) for i, c in enumerate(contents)]
    return spark.createDataFrame(rows, "stored_filename string, content binary")


def test_booleans_with_missing_cells_compare_by_truth_value(spark):
    files = _files(spark, b"flag,n\nTrue,1\ntrue,2\nNA,3\n")
    flag = S.column_summaries(files).where("column_position = 0").first()
    assert (flag["data_type"], flag["unique_count"], flag["missing_count"]) == ("object", 1, 1)
    assert S.previews(files).orderBy("position").first()["record"] == '{"flag":true,"n":1}'


def test_number_followed_by_line_break_is_text(spark):
    types = S.column_types(_files(spark, b'a,b\n"12\n",12\n')).orderBy("column_position").collect()
    assert [r["data_type"] for r in types] == ["object", "int64"]


def test_extension_must_end_the_name(spark):
    names = spark.createDataFrame([("x.csv",), ("x.csv\n",), (".csv",), ("a/b.CSV",)], "name string")
    assert [r[0] for r in names.select(N.has_csv_extension(F.col("name"))).collect()] == [True, False, False, True]


def test_unique_names_take_first_free_suffix():
    assert unique_names(["a", "a", "a.1", "", "a", "Unnamed: 3"]) == ["a", "a.1", "a.1.1", "Unnamed: 3", "a.2", "Unnamed: 3.1"]
    start = time.time()
    assert unique_names(["x"] * 200_000)[-1] == "x.199999"
    assert time.time() - start < 5


def test_empty_inputs_give_empty_outcomes(spark, tmp_path):
    uploads = spark.createDataFrame([], "upload_id bigint, received_at timestamp, filename string, content_type string, content binary")
    entries = spark.createDataFrame([], ingest.CATALOG_SCHEMA)
    store = spark.createDataFrame([], ingest.STORE_SCHEMA)
    requests = spark.createDataFrame([], "request_id bigint, received_at timestamp, original_filename string, content_type string, size_bytes bigint")
    assert ingest.ingest_uploads(uploads, entries, store, str(tmp_path / "a")).collect() == []
    assert ingest.register_datasets(requests, entries, str(tmp_path / "b")).collect() == []


def test_unreadable_ledger_is_an_error(spark, tmp_path):
    ledger = tmp_path / "ledger"
    ledger.mkdir()
    (ledger / "part-0.parquet").write_bytes(b"not a parquet file")
    with pytest.raises(Exception):
        ingest.read_or_empty(spark, str(ledger), "id bigint").collect()
    assert ingest.read_or_empty(spark, str(tmp_path / "none"), "id bigint").count() == 0


def test_header_only_file_is_materialised(spark):
    cells = S.typed_cells(_files(spark, b"a,b\n", b"a\n1\n"))
    empty = S.typed_table(cells, "f0.csv")
    assert empty.columns == ["row_number", "a", "b"] and empty.count() == 0
    assert [tuple(r) for r in S.typed_table(cells, "f1.csv").collect()] == [(1, 1)]


def test_missing_cells_counts_markers_and_short_records(spark):
    got = S.missing_cells(_files(spark, b"a,b\nNA,1\n2\n")).orderBy("column_position").collect()
    assert [(r["cells"], r["missing_count"]) for r in got] == [(2, 1), (2, 1)]


def test_sketches_count_empty_text(spark):
    df = spark.createDataFrame([("",), ("a",), ("b",), (None,)], "t string")
    assert colops.approx_unique_counts(df).first()["unique_count_estimate"] == 3


def test_completeness_needs_no_grouping(spark):
    df = spark.createDataFrame([(1.0, None), (float("nan"), "x")], "a double, b string")
    counts = colops.cell_counts(df)
    assert tuple(counts.first()) == (2, 2, 2)
    assert "hashpartitioning" not in counts._jdf.queryExecution().toString()


def test_profile_of_groups_equals_profile_of_records(spark):
    groups = spark.createDataFrame([(1, "a", 3), (None, "b", 1), (5, "a", 2), (1, "a", 1)], "x int, y string, k bigint")
    records = groups.select("x", "y", F.explode(F.sequence(F.lit(1), F.col("k").cast("int")))).drop("col")
    assert TableProfiler(groups, weight="k").column_profile().collect() == TableProfiler(records).column_profile().collect()


def test_stale_profiles(spark):
    hour = datetime.timedelta(hours=1)
    stored = spark.createDataFrame([("a", T0 + hour), ("b", T0), ("c", T0 + hour), ("d", T0)], "stored_filename string, modified_at timestamp")
    runs = spark.createDataFrame(
        [("a", T0), ("a", None), ("b", T0), ("c", T0), ("c", T0 + 2 * hour)], "stored_filename string, profiled_at timestamp"
    )
    assert [r[0] for r in catalog.stale_profiles(stored, runs).collect()] == ["a"]


def test_lost_stream_state_stops_the_job(spark, tmp_path):
    table = tmp_path / "revenue_records.parquet"
    rows = lambda n: spark.createDataFrame([(i, float(i)) for i in range(n)], "a int, b double").coalesce(1)
    rows(3).write.parquet(str(table))
    first = {r["name"]: r["unique_count"] for r in jobs.incremental_column_profile(spark, str(tmp_path)).collect()}
    assert first == {"a": 3, "b": 3}
    rows(5).write.mode("append").parquet(str(table))
    again = {r["name"]: r["unique_count"] for r in jobs.incremental_column_profile(spark, str(tmp_path)).collect()}
    assert again == {"a": 5, "b": 5}
    state = os.path.join(jobs.job_folder(spark, "incremental_column_profile/segments", str(tmp_path)), "state", "width=1", "batch=1")
    os.rename(state.removeprefix("file:"), str(tmp_path / "moved"))
    rows(6).write.mode("append").parquet(str(table))
    with pytest.raises(Exception, match="PATH_NOT_FOUND|Path does not exist"):
        jobs.incremental_column_profile(spark, str(tmp_path))
