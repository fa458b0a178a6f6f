"""Distinct counts by bitmap and duplicate rows by fingerprint, on small tables made up for the tests."""

import datetime

import pytest
from pyspark.sql import functions as F

from tabprofile.operators import columns, duplicates


def test_distinct_counts_of_near_and_far_values(spark):
    day = datetime.date(1969, 12, 30)
    rows = [(i % 40_000 - 20_000, -(2**63) + i % 7, day + datetime.timedelta(i % 9), i % 3 == 0, f"t{i % 11}", None) for i in range(50_000)]
    rows += [(None, 2**63 - 1, None, None, None, None)]
    table = spark.createDataFrame(rows, "near int, far long, day date, flag boolean, word string, empty int")
    got = {r["name"]: r["unique_count"] for r in columns.unique_counts(table).collect()}
    assert got == {"near": 40_000, "far": 8, "day": 9, "flag": 2, "word": 11, "empty": 0}
    assert set(columns._bitmap_starts(table)) == {"near", "day", "flag"}
    assert [r["unique_count"] for r in columns.unique_counts(table.limit(0)).collect()] == [0] * 6


def test_distinct_values_of_several_columns_are_never_held_together(spark):
    table = spark.createDataFrame([(f"a{i}", i / 7, None if i % 2 else "x") for i in range(30)], "a string, b double, c string")
    counts = columns.unique_counts(table)
    assert {r["name"]: r["unique_count"] for r in counts.collect()} == {"a": 30, "b": 30, "c": 1}
    # A joint aggregation of all columns begins with a copy of every row for each column.
    assert "Expand" not in counts._jdf.queryExecution().optimizedPlan().toString()


ROWS = [(1, None, 0.0), (1, None, -0.0), (None, 1, 0.0), (None, 1, float("nan")), (None, 1, None), (2, 2, 2.0)] + [(7, 7, 7.0)] * 50


@pytest.mark.parametrize("broadcast", [0, 1000])
@pytest.mark.parametrize("clash", [False, True])
def test_duplicates_are_exact_whatever_the_fingerprints(spark, monkeypatch, broadcast, clash):
    monkeypatch.setattr(duplicates, "BROADCAST_PRINTS", broadcast)
    monkeypatch.setattr(duplicates, "FREQUENT", 1)
    if clash:  # Every row gets the same fingerprint.
        monkeypatch.setattr(duplicates.F, "xxhash64", lambda *parts: F.lit(5).cast("bigint"))
    table = spark.createDataFrame(ROWS, "a int, _print_high int, c double")
    groups = {tuple(r) for r in duplicates.duplicate_row_groups(table).collect()}
    assert groups == {(1, None, 0.0, 2), (None, 1, None, 2), (7, 7, 7.0, 50)}
    assert tuple(duplicates.table_counts(table).first()) == (56, 3, 7, 51)
    assert tuple(duplicates.table_counts(table.limit(0)).first()) == (0, 3, 0, 0)


def test_rows_that_differ_in_a_map_are_no_duplicates(spark):
    table = spark.sql("select * from values (1, map('a', 1, 'b', 2)), (1, map('b', 2, 'a', 1)), (1, map('a', 2)) as t(id, m)")
    assert duplicates.table_counts(table).first()["duplicate_rows"] == 1


def test_unique_rows_are_not_shuffled_whole(spark):
    table = spark.range(100).select("id", F.repeat(F.lit("x"), 100).alias("wide"))
    rows, names = duplicates.with_fingerprint(table)
    found = duplicates._repeated_rows(rows, names, duplicates._by_fingerprint(rows, names))
    assert "Exchange hashpartitioning" not in found._jdf.queryExecution().executedPlan().toString()


def test_large_tables_are_grouped_in_parts(spark, monkeypatch):
    monkeypatch.setattr(duplicates, "ROWS_TOGETHER", 20)
    table = spark.createDataFrame(ROWS + [(None, None, float(i)) for i in range(40)], "a int, b int, c double")
    groups = duplicates.row_groups(table, "k")
    got = [tuple(r) for r in groups.collect()]
    want = {(1, None, 0.0, 2), (None, 1, 0.0, 1), (None, 1, None, 2), (2, 2, 2.0, 1), (7, 7, 7.0, 50)} | {(None, None, float(i), 1) for i in range(40)}
    assert len(got) == len(want) and set(got) == want
    assert groups._jdf.queryExecution().optimizedPlan().toString().count("Aggregate [") == 5
    assert {tuple(r) for r in duplicates.merge_groups(groups.unionByName(groups), "k").collect()} == {(*r[:3], 2 * r[3]) for r in want}
