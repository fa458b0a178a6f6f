"""How far a table's values and missing shares move from month to month."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabprofile.functions.labels import is_numeric_type
from tabprofile.functions.missing import is_missing, nan_to_null_column
from tabprofile.functions.rounding import share
from tabprofile.sources.tables import read_table

# Longer values are compared by their checksum.
LONG_TEXT = 64
# Ranges of numbers for each power of two; running shares are added up within ranges first.
RANGES = 1024


def month_of(time: Column) -> Column:
    """The UTC calendar month of a timestamp as ``YYYY-MM``, whatever the session's time zone."""
    days = F.floor(F.unix_micros(time) / F.lit(86_400_000_000)).cast("int")
    return F.date_format(F.date_from_unix_date(days), "yyyy-MM")


def _as_text(name: str, kind: T.DataType) -> Column:
    """The value as text that is equal exactly for equal values."""
    text = F.col(name) if isinstance(kind, T.StringType) else F.when(F.col(name).isNotNull(), F.to_json(F.struct(F.col(name))))
    return F.when(F.length(text) <= LONG_TEXT, text).otherwise(F.concat(F.lit("#"), F.sha2(text, 256)))


def _range_of(x: Column) -> Column:
    """A whole number that never falls as ``x`` grows, with ``RANGES`` steps for each power of two."""
    size = F.floor(F.log2(F.greatest(F.abs(x), F.lit(1e-300))) * RANGES) + 1000 * RANGES
    endless = F.abs(x) == float("inf")
    return F.when(x == 0, 0).otherwise(F.signum(x) * F.when(endless, 10_000 * RANGES).otherwise(size)).cast("long")


def _pairs(counts: DataFrame, months: DataFrame) -> DataFrame:
    """Each value's count in a month next to that in the month before: ``month, value, now, before``."""
    # A month's counts serve twice: as its own, and as those before the next month.
    use = lambda at, now: months.select(F.col(at).alias("_at"), "month", F.lit(now).alias("_now"))
    uses = use("month", True).unionByName(use("previous_month", False))
    used = counts.withColumnRenamed("month", "_at").join(F.broadcast(uses), "_at")
    count = lambda own: F.coalesce(F.sum(F.when(F.col("_now") == own, F.col("n"))), F.lit(0))
    return used.groupBy("month", "value").agg(count(True).alias("now"), count(False).alias("before"))


def monthly_drift(table: DataFrame, time: str) -> DataFrame:
    """Compare every column's values in each month with the latest earlier month that has rows.

    ``distance`` is the largest difference between the months' running shares for
    numeric columns, and half the sum of all differences between the values' shares
    for others.  Missing values don't count; without others it is null.  Rows
    without a time belong to no month.
    """
    fields = [f for f in table.schema.fields if f.name != time]
    dated = table.where(F.col(time).isNotNull()).withColumn("_month", month_of(F.col(time)))
    missing = F.array(*[F.struct(F.lit(f.name).alias("name"), F.count_if(is_missing(f.name, f.dataType)).alias("missing")) for f in fields])
    totals = dated.groupBy(F.col("_month").alias("month")).agg(F.count("*").alias("rows"), missing.alias("columns"))
    # One row for each calendar month.
    months = totals.select("month", F.lag("month").over(Window.orderBy("month")).alias("previous_month")).where("previous_month is not null")
    shares = totals.select("month", "rows", F.inline("columns")).withColumn("present", F.col("rows") - F.col("missing"))
    facts = shares.join(F.broadcast(months), "month").join(
        shares.select(F.col("month").alias("previous_month"), "name", *[F.col(c).alias(f"_{c}") for c in ("rows", "missing", "present")]), ["previous_month", "name"]
    )

    def compared(columns: list[tuple[str, Column]]) -> DataFrame:
        # Column by column: a task then holds the distinct values of one column, not of all.
        values = lambda v: dated.select(F.col("_month").alias("month"), v.alias("value")).where("value is not null")
        counts = lambda v: values(v).groupBy("month", "value").agg(F.count("*").alias("n"))
        return reduce(DataFrame.unionByName, [_pairs(counts(v), months).withColumn("name", F.lit(n)) for n, v in columns])

    size = F.broadcast(facts.select("month", "name", "present", "_present"))
    apart = F.abs(F.try_divide("now", "present") - F.try_divide("before", "_present"))
    found = []
    numeric = [(f.name, nan_to_null_column(f.name, f.dataType).cast("double")) for f in fields if is_numeric_type(f.dataType)]
    if numeric:
        values = compared(numeric).withColumn("_range", _range_of(F.col("value")))
        group = ["month", "name", "_range"]
        ranges = values.groupBy(*group).agg(F.sum("now").alias("_now"), F.sum("before").alias("_before"))
        earlier = Window.partitionBy("month", "name").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
        starts = ranges.select(*group, *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(c) for c in ("_now", "_before")])
        up_to = Window.partitionBy(*group).orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
        running = values.select(*group, *[F.sum(c).over(up_to).alias(c) for c in ("now", "before")]).join(starts, group)
        running = running.select("month", "name", (F.col("now") + F.col("_now")).alias("now"), (F.col("before") + F.col("_before")).alias("before"))
        found.append(running.join(size, ["month", "name"]).groupBy("month", "name").agg(F.max(apart).alias("distance")))
    other = [(f.name, _as_text(f.name, f.dataType)) for f in fields if not is_numeric_type(f.dataType)]
    if other:
        values = compared(other).join(size, ["month", "name"])
        found.append(values.groupBy("month", "name").agg((F.sum(apart) / 2).alias("distance")))
    distances = reduce(DataFrame.unionByName, found)
    return facts.join(distances, ["month", "name"], "left").select(
        "month", "name", "previous_month",
        share("_missing", "_rows").alias("previous_missing_percentage"),
        share("missing", "rows").alias("missing_percentage"),
        F.when((F.col("present") > 0) & (F.col("_present") > 0), F.col("distance")).alias("distance"),
    )


def monthly_column_drift(spark: SparkSession, root: str) -> DataFrame:
    """How far each column of the revenue export moved from one month to the next."""
    return monthly_drift(read_table(spark, root, "revenue_records"), "recorded_at")
