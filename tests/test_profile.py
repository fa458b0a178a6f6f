"""Profile and quality numbers on small tables built here, odd rows included."""

import math
import random

import pytest
from pyspark.sql import functions as F

from tabprofile.functions.rounding import round2
from tabprofile.operators import duplicates as dupops
from tabprofile.operators import quality as qops
from tabprofile.operators import quantiles as qtl
from tabprofile.plans.table_profile import TableProfiler


def by_name(rows):
    return {r["name"]: r for r in rows}


def test_round2_matches_python_round(spark):
    values = [105.245, 2.675, 0.125, 0.375, -2.675, 1e-9, -1e-9, 79194.095, 33.335, 1234567.885]
    rnd = random.Random(7)
    values += [round(rnd.uniform(-1e4, 1e4), 3) for _ in range(300)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(round2("x")).collect()]
    assert got == [round(v, 2) + 0.0 for v in values]
    special = spark.createDataFrame([(float("inf"),), (float("-inf"),), (float("nan"),)], "x double")
    out = [r[0] for r in special.select(round2("x")).collect()]
    assert out[0] == math.inf and out[1] == -math.inf and math.isnan(out[2])


def test_one_outlier_in_five_values(spark):
    df = spark.createDataFrame([(v,) for v in [10, 11, 12, 13, 1000]], "value bigint")
    p = TableProfiler(df)
    row = p.column_profile().collect()[0]
    assert row["data_type"] == "int64"
    assert (row["outlier_count"], row["outlier_percentage"]) == (1, 20.0)
    assert (row["first_quartile"], row["median"], row["third_quartile"]) == (11.0, 12.0, 13.0)
    assert (row["mean"], row["standard_deviation"]) == (209.2, 395.4)
    f = p.iqr_fences().collect()[0]
    assert (f["lower_bound"], f["upper_bound"]) == (8.0, 16.0)


def test_quality_with_missing_and_repeated_rows(spark):
    df = spark.createDataFrame([("Alice", 100.0), ("Bob", None), ("Bob", None)], "name string, revenue double")
    q = qops.quality_report(dupops.table_counts(df)).collect()[0]
    assert q["score"] == 66.67 and q["missing_cell_count"] == 2
    assert [i["severity"] for i in q["issues"]] == ["high", "high"]
    assert q["issues"][1]["message"] == "Dataset contains 1 duplicate rows (33.33% of all rows)."


def test_two_row_sales_profile(spark):
    df = spark.createDataFrame([("Alice", 120.50), ("Bob", 89.99)], "name string, revenue double")
    rows = by_name(TableProfiler(df).column_profile().collect())
    rev = rows["revenue"]
    assert (rev["minimum"], rev["maximum"], rev["mean"]) == (89.99, 120.5, 105.25)
    assert (rev["first_quartile"], rev["median"], rev["third_quartile"]) == (97.62, 105.25, 112.87)
    assert rows["name"]["mean"] is None
    q = qops.quality_report(dupops.table_counts(df)).collect()[0]
    assert (q["score"], q["completeness_percentage"], q["issues"]) == (100.0, 100.0, [])


def test_fences_and_ties(spark):
    a = spark.createDataFrame([(float(v),) for v in [1, 2, 3, 4, 7]], "x double")
    assert TableProfiler(a).column_profile().collect()[0]["outlier_count"] == 0
    b = spark.createDataFrame([(float(v),) for v in [5, 5, 5, 5, 6]], "x double")
    assert TableProfiler(b).column_profile().collect()[0]["outlier_count"] == 1


def test_nan_is_missing_and_equal_to_null(spark):
    df = spark.createDataFrame([(1.0,), (float("nan"),), (None,)], "x double")
    row = TableProfiler(df).column_profile().collect()[0]
    assert (row["missing_count"], row["unique_count"]) == (2, 1)
    assert dupops.duplicate_rows(df).collect()[0]["duplicate_row_count"] == 1


def test_empty_and_all_missing(spark):
    empty = spark.createDataFrame([], "a bigint, b string")
    q = qops.quality_report(dupops.table_counts(empty)).collect()[0]
    assert (q["score"], q["completeness_percentage"], q["duplicate_percentage"]) == (100.0, 100.0, 0.0)
    df = spark.createDataFrame([(None, True), (None, False)], "v double, flag boolean")
    rows = by_name(TableProfiler(df).column_profile().collect())
    assert rows["v"]["unique_count"] == 0 and rows["v"]["mean"] is None
    assert rows["flag"]["data_type"] == "bool" and rows["flag"]["median"] is None


@pytest.mark.parametrize("missing,severity", [(4, "low"), (5, "medium"), (19, "medium"), (20, "high")])
def test_severity_boundaries(spark, missing, severity):
    # A unique id keeps rows distinct; 2 * missing nulls in 200 cells is a share of `missing` percent.
    df = spark.createDataFrame([(i, None if i < 2 * missing else i) for i in range(100)], "id bigint, a bigint")
    issues = qops.quality_issues(dupops.table_counts(df)).collect()
    assert [(i["code"], i["severity"]) for i in issues] == [("missing_values", severity)]


def test_tiny_missing_share_still_raises_issue(spark):
    df = spark.range(100000).select(F.when(F.col("id") == 0, None).otherwise(F.col("id")).alias("a"))
    q = qops.quality_report(dupops.table_counts(df)).collect()[0]
    assert q["completeness_percentage"] == 100.0
    assert q["issues"][0]["message"] == "Dataset contains 1 missing cells (0.0% incomplete)."


def test_appending_a_copy_adds_one_duplicate(spark):
    rows = [(1, "a", [1.0]), (1, "a", None), (None, None, [2.0]), (2, "b", [])]
    df = spark.createDataFrame(rows, "k bigint, s string, arr array<double>")
    base = dupops.duplicate_rows(df).collect()[0][0]
    for r in rows:
        more = df.union(spark.createDataFrame([r], df.schema))
        assert dupops.duplicate_rows(more).collect()[0][0] == base + 1


def _brute(values, ranks):
    s = sorted(values)
    return {r: s[r] for r in ranks}


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_rank_selection_matches_sorting(spark, seed):
    rnd = random.Random(seed)
    values = [float(rnd.choice([rnd.gauss(0, 1e3), rnd.randint(-5, 5), 7.0, 1e300, -1e-300])) for _ in range(2000)]
    values += [math.inf] * 3 + [-math.inf] * 2 + [42.0] * 700
    df = spark.createDataFrame([("x", v) for v in values], "name string, value double")
    n = len(values)
    ranks = sorted({0, 1, n // 4, n // 2, (3 * n) // 4, n - 3, n - 1, 2, 4})
    finite = [v for v in values if math.isfinite(v)]
    bounds = {"x": qtl.Bounds(n, 2, 3, min(finite), max(finite))}
    # Tiny limits force several narrowing rounds, as on very large tables.
    got = qtl.order_statistics(df, {"x": ranks}, bounds, exact_limit=50, bins=8)
    want = _brute(values, ranks)
    assert {r: got[("x", r)] for r in ranks} == want


def test_weighted_profile_equals_expanded(spark):
    rows = [(1.0, "a"), (1.0, "a"), (2.5, None), (float("nan"), "b"), (10.0, "a"), (None, None)] * 3
    df = spark.createDataFrame(rows, "x double, s string")
    plain = TableProfiler(df).column_profile().collect()
    grouped = dupops.row_groups(df, "_k")
    weighted = TableProfiler(grouped, weight="_k").column_profile().collect()
    assert str(plain) == str(weighted)


def test_partitioning_does_not_change_results(spark):
    rnd = random.Random(5)
    rows = [(rnd.randint(0, 20), rnd.choice(["a", "b", None])) for _ in range(500)]
    df = spark.createDataFrame(rows, "a bigint, b string")
    one = TableProfiler(df.coalesce(1)).column_profile().collect()
    many = TableProfiler(df.repartition(7)).column_profile().collect()
    assert one == many
