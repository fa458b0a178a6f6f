"""Rank correlation of all pairs of numeric columns.

Ranks count only rows in which both columns have a value, so a value has one rank
for each partner of its column.  Distinct values are counted first, once for all
partners, and put in order in ranges of even size; ranks then follow from running
totals.  They return to their rows through a single join, however many columns
there are, and the products of ranks are added up for many rows at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabprofile.functions.labels import is_numeric_type
from tabprofile.functions.missing import nan_to_null_column
from tabprofile.session import shared_folder
from tabprofile.sources.tables import read_table

RESULT = "name string, other_name string, row_count long, correlation double"
# Rows whose ranks one task puts together: bounds its memory, however long the table.
ROWS_TOGETHER = 500_000


def _ranks(cells: DataFrame, partners: int) -> DataFrame:
    """``column, value, ranks``: the mean rank beside each partner, counted from the middle rank."""
    beside = [f"_{i}" for i in range(partners)]
    counts = cells.groupBy("column", "value").agg(*[F.count_if(F.col("there")[i]).alias(c) for i, c in enumerate(beside)])
    # Written down, so that every later step sees the same ranges.
    ranged = counts.repartitionByRange("column", "value").withColumn("_range", F.spark_partition_id()).checkpoint()
    totals = ranged.groupBy("column", "_range").agg(*[F.sum(c).alias(c) for c in beside])
    before = Window.partitionBy("column").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("column")
    # One row for each column and range.
    starts = totals.select(
        "column", "_range",
        F.array(*[F.coalesce(F.sum(c).over(before), F.lit(0)) for c in beside]).alias("_before"), F.array(*[F.sum(c).over(whole) for c in beside]).alias("_all"),
    )
    smaller = Window.partitionBy("column", "_range").orderBy("value").rowsBetween(Window.unboundedPreceding, -1)
    running = ranged.select("column", "value", "_range", *beside, F.array(*[F.coalesce(F.sum(c).over(smaller), F.lit(0)) for c in beside]).alias("_smaller"))
    rank = lambda i, c: F.col("_before")[i] + F.col("_smaller")[i] + (F.col(c) - F.col("_all")[i]) / 2
    return running.join(F.broadcast(starts), ["column", "_range"]).select("column", "value", F.array(*[rank(i, c) for i, c in enumerate(beside)]).alias("ranks"))


def _products(columns: int):
    """Add up, for each pair of columns, the products of ranks in rows that have both; cells come in order of their rows."""
    first, second = np.triu_indices(columns, 1)

    def added(row: np.ndarray, column: np.ndarray, ranks: np.ndarray) -> np.ndarray:
        place = np.cumsum(np.diff(row, prepend=row[:1]) != 0)
        wide = np.full((place[-1] + 1 if len(place) else 0, columns, columns), np.nan)
        wide[place, column] = ranks
        x, y = wide[:, first, second], wide[:, second, first]
        both = ~(np.isnan(x) | np.isnan(y))
        x, y = np.where(both, x, 0), np.where(both, y, 0)
        return np.array([both.sum(0), (x * y).sum(0), (x * x).sum(0), (y * y).sum(0)])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, rest = np.zeros((4, len(first))), None
        for batch in batches:
            if not batch.num_rows:
                continue
            cells = [batch["row"].to_numpy(), batch["column"].to_numpy(), batch["ranks"].flatten().to_numpy().reshape(-1, columns)]
            if rest:
                cells = [np.concatenate(parts) for parts in zip(rest, cells)]
            # The last row may go on in the next batch.
            whole = np.searchsorted(cells[0], cells[0][-1])
            total += added(*[c[:whole] for c in cells])
            rest = [c[whole:] for c in cells]
        if rest:
            total += added(*rest)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(first), dtype=np.int32)), pa.array(total[0].astype(np.int64)), *map(pa.array, total[1:])], ["pair", "n", "xy", "xx", "yy"])

    return add


def rank_correlations(table: DataFrame) -> DataFrame:
    """Spearman's correlation of every pair of numeric columns: ``name, other_name, row_count, correlation``.

    Equal values share their mean rank; infinities rank first or last.  Values are
    compared as doubles.  Without two different values on both sides the correlation
    is null.
    """
    fields = [f for f in table.schema.fields if is_numeric_type(f.dataType)]
    spark = table.sparkSession
    if len(fields) < 2:
        return spark.createDataFrame([], RESULT)
    shared_folder(spark)
    values = F.array(*[nan_to_null_column(f.name, f.dataType).cast("double") + F.lit(0.0) for f in fields])
    rows = table.select(F.monotonically_increasing_id().alias("row"), values.alias("values")).checkpoint()
    there = F.transform("values", lambda v: v.isNotNull())
    cells = rows.select("row", there.alias("there"), F.posexplode("values").alias("column", "value")).where("value is not null")
    ranked = cells.select("row", "column", "value").join(_ranks(cells, len(fields)), ["column", "value"])
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), rows.count() // ROWS_TOGETHER + 1)
    by_row = ranked.select("row", "column", "ranks").repartition(tasks, "row").sortWithinPartitions("row")
    sums = by_row.mapInArrow(_products(len(fields)), "pair int, n long, xy double, xx double, yy double").groupBy("pair").agg(
        F.sum("n").alias("row_count"), F.try_divide(F.sum("xy"), F.sqrt(F.sum("xx")) * F.sqrt(F.sum("yy"))).alias("correlation")
    )
    pairs = combinations(range(len(fields)), 2)
    named = spark.createDataFrame([(i, fields[a].name, fields[b].name) for i, (a, b) in enumerate(pairs)], "pair int, name string, other_name string")
    return named.join(sums, "pair", "left").select("name", "other_name", F.coalesce("row_count", F.lit(0)).alias("row_count"), "correlation")


def column_correlations(spark: SparkSession, root: str) -> DataFrame:
    """How strongly the numeric columns of the revenue export rise and fall together."""
    return rank_correlations(read_table(spark, root, "revenue_records"))
