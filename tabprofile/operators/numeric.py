"""Numeric columns: their values as doubles and single-pass statistics.

Numeric columns are those of integer, floating and decimal type.  Their
non-missing values, converted to double, are the input of every numeric
statistic.  Range, mean and spread of all numeric columns come from one
aggregation over the wide table: a single scan whose partial aggregates are
combined map-side, whatever the number of rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabprofile.functions.labels import is_numeric_type
from tabprofile.functions.missing import nan_to_null_column
from tabprofile.functions.rounding import round2

INF = float("inf")

NUMERIC_SUMMARY_SCHEMA = (
    "name string, n bigint, minimum double, maximum double, mean double, "
    "standard_deviation double, finite_min double, finite_max double, "
    "neg_inf bigint, pos_inf bigint"
)


def numeric_fields(df: DataFrame) -> list[T.StructField]:
    return [f for f in df.schema.fields if is_numeric_type(f.dataType)]


def as_double(f: T.StructField) -> Column:
    """The column as double with NaN turned into null."""
    return nan_to_null_column(f.name, f.dataType).cast("double")


def numeric_values(df: DataFrame, weighted: DataFrame | None = None) -> DataFrame:
    """Long form ``(name, value)``: one row per non-missing numeric value.

    A multiset: repeated values and repeated rows each give a row.  With
    ``weighted`` (``df``'s rows plus a ``weight`` column named by the caller,
    see ``TableProfiler``) the rows carry that weight.
    """
    fields = numeric_fields(df)
    if not fields:
        return df.sparkSession.createDataFrame([], "name string, value double")
    pairs = F.array(
        *[F.struct(F.lit(f.name).alias("name"), as_double(f).alias("value")) for f in fields]
    )
    if weighted is not None:
        wcol = [c for c in weighted.columns if c not in df.columns][0]
        return weighted.select(F.col(wcol).cast("bigint").alias("weight"), F.inline(pairs)).where(
            F.col("value").isNotNull()
        )
    return df.select(F.inline(pairs)).where(F.col("value").isNotNull())


def summary_struct(f: T.StructField, weight: Column | None = None) -> Column:
    """Per-column summary aggregate; with ``weight`` each row counts that many times.

    The weighted spread is left to a second pass around the mean.
    """
    if weight is None:
        return _summary_struct(f)
    x = as_double(f)
    is_inf = F.abs(x) == F.lit(INF)
    finite = F.when(~is_inf, x)
    n = F.coalesce(F.sum(F.when(x.isNotNull(), weight)), F.lit(0))
    return F.struct(
        F.lit(f.name).alias("name"),
        n.cast("bigint").alias("n"),
        F.min(x).alias("minimum"),
        F.max(x).alias("maximum"),
        (F.sum(x * weight) / n).alias("mean"),
        F.lit(None).cast("double").alias("standard_deviation"),
        F.min(finite).alias("finite_min"),
        F.max(finite).alias("finite_max"),
        F.coalesce(F.sum(F.when(x == F.lit(-INF), weight)), F.lit(0)).cast("bigint").alias("neg_inf"),
        F.coalesce(F.sum(F.when(x == F.lit(INF), weight)), F.lit(0)).cast("bigint").alias("pos_inf"),
    )


def _summary_struct(f: T.StructField) -> Column:
    x = as_double(f)
    is_inf = F.abs(x) == F.lit(INF)
    finite = F.when(~is_inf, x)
    n = F.count(x)
    return F.struct(
        F.lit(f.name).alias("name"),
        n.cast("bigint").alias("n"),
        F.min(x).alias("minimum"),
        F.max(x).alias("maximum"),
        F.avg(x).alias("mean"),
        # IEEE rules: any infinite value makes the spread undefined.
        F.when(F.count_if(is_inf) > 0, F.lit(float("nan"))).otherwise(F.stddev_pop(x))
        .alias("standard_deviation"),
        F.min(finite).alias("finite_min"),
        F.max(finite).alias("finite_max"),
        F.count_if(x == F.lit(-INF)).cast("bigint").alias("neg_inf"),
        F.count_if(x == F.lit(INF)).cast("bigint").alias("pos_inf"),
    )


def numeric_summary(df: DataFrame) -> DataFrame:
    """One row per numeric column with count, range, mean, spread and infinity counts.

    Values are unrounded; statistics are null for a column without values.
    The standard deviation is the population form (divisor n).
    """
    fields = numeric_fields(df)
    if not fields:
        return df.sparkSession.createDataFrame([], NUMERIC_SUMMARY_SCHEMA)
    return df.agg(F.array(*[_summary_struct(f) for f in fields]).alias("_s")).select(
        F.inline("_s")
    )


def numeric_range(df: DataFrame) -> DataFrame:
    """Per numeric column: unrounded ``minimum`` and ``maximum`` as doubles."""
    return numeric_summary(df).select("name", "minimum", "maximum")


def numeric_mean(df: DataFrame) -> DataFrame:
    """Per numeric column: ``round2`` of the arithmetic mean."""
    return numeric_summary(df).select("name", round2("mean").alias("mean"))


def numeric_stddev(df: DataFrame) -> DataFrame:
    """Per numeric column: ``round2`` of the population standard deviation."""
    return numeric_summary(df).select(
        "name", round2("standard_deviation").alias("standard_deviation")
    )
