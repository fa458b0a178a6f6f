"""Jobs over the revenue export, the large table the profiler is run on.

Each job takes a Spark session and the folder holding the tables and returns
a DataFrame; the table is read as ``revenue_records``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprofile.functions.rounding import round2
from tabprofile.operators import columns as colops
from tabprofile.operators import duplicates as dupops
from tabprofile.operators import numeric as numops
from tabprofile.operators import quality as qops
from tabprofile.operators import quantiles as qtl
from tabprofile.plans.table_profile import TableProfiler
from tabprofile.sources.tables import read_table

TABLE = "revenue_records"


def load(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, TABLE)


def table_shape(spark: SparkSession, root: str) -> DataFrame:
    """Row and column count of the export."""
    return colops.table_shape(load(spark, root))


def column_types(spark: SparkSession, root: str) -> DataFrame:
    """Each column's profile type label and whether it is numeric."""
    return colops.column_types(load(spark, root))


def missing_counts(spark: SparkSession, root: str) -> DataFrame:
    """Missing (null or NaN) values per column and their share of rows."""
    return colops.missing_counts(load(spark, root))


def unique_counts(spark: SparkSession, root: str) -> DataFrame:
    """Exact distinct non-missing values per column."""
    return colops.unique_counts(load(spark, root))


def approx_unique_counts(spark: SparkSession, root: str) -> DataFrame:
    """HyperLogLog estimates of distinct values per column, within 5%."""
    return colops.approx_unique_counts(load(spark, root))


def numeric_values(spark: SparkSession, root: str) -> DataFrame:
    """Every non-missing numeric value as ``(name, value)``."""
    return numops.numeric_values(load(spark, root))


def numeric_range(spark: SparkSession, root: str) -> DataFrame:
    return numops.numeric_range(load(spark, root))


def numeric_mean(spark: SparkSession, root: str) -> DataFrame:
    return numops.numeric_mean(load(spark, root))


def numeric_stddev(spark: SparkSession, root: str) -> DataFrame:
    return numops.numeric_stddev(load(spark, root))


def numeric_median(spark: SparkSession, root: str) -> DataFrame:
    """Exact median of each numeric column, rounded to two places."""
    q = TableProfiler(load(spark, root)).quartiles
    return q.select("name", round2("median").alias("median"))


def numeric_quartiles(spark: SparkSession, root: str) -> DataFrame:
    """Exact interpolated first and third quartiles, rounded to two places."""
    q = TableProfiler(load(spark, root)).quartiles
    return q.select(
        "name",
        round2("first_quartile").alias("first_quartile"),
        round2("third_quartile").alias("third_quartile"),
    )


def iqr_fences(spark: SparkSession, root: str) -> DataFrame:
    """Tukey fences at 1.5 interquartile ranges, unrounded."""
    return TableProfiler(load(spark, root)).iqr_fences()


def outlier_values(spark: SparkSession, root: str) -> DataFrame:
    """Every numeric value strictly outside its column's fences."""
    return TableProfiler(load(spark, root)).outlier_values()


def outlier_summary(spark: SparkSession, root: str) -> DataFrame:
    """Outlier count and share of non-missing values per numeric column."""
    return TableProfiler(load(spark, root)).outlier_summary()


def column_profile(spark: SparkSession, root: str) -> DataFrame:
    """Full per-column profile of the export."""
    return TableProfiler(load(spark, root)).column_profile()


def duplicate_rows(spark: SparkSession, root: str) -> DataFrame:
    return dupops.duplicate_rows(load(spark, root))


def duplicate_row_groups(spark: SparkSession, root: str) -> DataFrame:
    return dupops.duplicate_row_groups(load(spark, root))


def nan_to_null(spark: SparkSession, root: str) -> DataFrame:
    """The export with NaN turned into null, every other value unchanged."""
    return dupops.nan_to_null(load(spark, root))


def completeness(spark: SparkSession, root: str) -> DataFrame:
    return qops.completeness(colops.cell_counts(load(spark, root)))


def quality_issues(spark: SparkSession, root: str) -> DataFrame:
    return qops.quality_issues(dupops.table_counts(load(spark, root)))


def quality_score(spark: SparkSession, root: str) -> DataFrame:
    return qops.quality_score(dupops.table_counts(load(spark, root)))


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    return qops.quality_report(dupops.table_counts(load(spark, root)))


def approx_quartiles(spark: SparkSession, root: str) -> DataFrame:
    """Quartiles within 1% rank error from Spark's quantile sketch.

    ``percentile_approx`` merges fixed-size summaries, so memory stays bounded;
    an accuracy of 1000 bounds the rank error by n / 1000.
    """
    vals = numops.numeric_values(load(spark, root))
    names = [f.name for f in numops.numeric_fields(load(spark, root))]
    est = vals.groupBy("name").agg(
        F.percentile_approx("value", [0.25, 0.5, 0.75], 1000).alias("q")
    )
    all_names = spark.createDataFrame([(n,) for n in names], "name string")
    return all_names.join(est, "name", "left").select(
        "name",
        F.col("q")[0].alias("first_quartile"),
        F.col("q")[1].alias("median"),
        F.col("q")[2].alias("third_quartile"),
    )


def profile_table(spark: SparkSession, root: str) -> DataFrame:
    """The full nested profile of the export in one row; the preview shows its earliest rows."""
    return TableProfiler(load(spark, root)).profile(["recorded_at", "customer_id", "order_count"])


def weighted_column_profile(spark: SparkSession, root: str) -> DataFrame:
    """Column profile of grouped sales, as if every group were written out record by record."""
    groups = read_table(spark, root, "sales_groups").where("occurrences > 0")
    return TableProfiler(groups, weight="occurrences").column_profile()
