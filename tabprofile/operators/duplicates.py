"""Duplicate rows: rows equal in every column to an earlier row.

NaN is turned into null first, so that missing equals missing.  A group of ``k``
equal rows adds ``k - 1`` duplicates.

Most rows of a large table are unique, and shuffling them whole to find that out
is the main cost.  So every row is reduced to a 128-bit fingerprint, and only
fingerprints are grouped.  Rows whose fingerprint occurs once have no equal.  The
others are grouped on their actual values, so a clash of fingerprints changes no
result.  Both groupings collapse repeated rows inside each map task, so even a
group holding a third of the table reaches its reducer as one row per task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabprofile.functions.missing import nan_to_null_column
from tabprofile.functions.rounding import share
from tabprofile.session import shared_folder

# The most fingerprints, of 16 bytes each, that are sent to every task.
BROADCAST_PRINTS = 1_000_000
# Fingerprints that are looked up apart from the others because they occur most often.
FREQUENT = 1000
# Rows that are grouped whole at a time.
ROWS_TOGETHER = 20_000_000


def comparable_column(f: T.StructField) -> Column:
    """The column as compared for row equality: NaN as null, maps as sorted entries."""
    if isinstance(f.dataType, T.MapType):
        return F.array_sort(F.map_entries(F.col(f.name))).alias(f.name)
    return nan_to_null_column(f.name, f.dataType).alias(f.name)


def nan_to_null(df: DataFrame) -> DataFrame:
    """The table with NaN replaced by null in floating columns, all else unchanged."""
    return df.select(*[nan_to_null_column(f.name, f.dataType).alias(f.name) for f in df.schema.fields])


def row_groups(df: DataFrame, count_col: str = "occurrences") -> DataFrame:
    """Distinct rows (NaN as null) with how many times each occurs."""
    cols = [comparable_column(f) for f in df.schema.fields]
    return _grouped(df.select(*cols), df.columns, F.count(F.lit(1)).alias(count_col))


def _grouped(rows: DataFrame, keys: list[str], total: Column) -> DataFrame:
    """Group rows by all of ``keys``, a large table in parts.

    A task that groups whole rows holds every different one it meets.  Equal rows are
    always in the same part, so parts can be grouped one by one, and what a task holds
    stops growing with the table.  Reading a table again costs less than moving it.
    """
    parts = rows.count() // ROWS_TOGETHER + 1
    if parts == 1:
        return rows.groupBy(*keys).agg(total)
    hashed = [F.col(f.name) for f in rows.schema.fields if f.name in keys and not _contains_map(f.dataType)]
    part = F.pmod(F.xxhash64(F.lit(3), *hashed), F.lit(parts))
    return reduce(DataFrame.unionByName, [rows.where(part == i).groupBy(*keys).agg(total) for i in range(parts)])


def _contains_map(dtype: T.DataType) -> bool:
    if isinstance(dtype, T.ArrayType):
        return _contains_map(dtype.elementType)
    if isinstance(dtype, T.StructType):
        return any(_contains_map(f.dataType) for f in dtype.fields)
    return isinstance(dtype, T.MapType)


def with_fingerprint(df: DataFrame) -> tuple[DataFrame, list[str]]:
    """The rows as compared, with two 64-bit hashes of them and the hashes' names.

    Hashes skip nulls, so every value is hashed with a flag that says whether it is
    there.  Maps have no hash; rows that differ in nothing else share a fingerprint.
    """
    rows = df.select(*[comparable_column(f) for f in df.schema.fields])
    prefix = "_print"
    while any(c.lower().startswith(prefix) for c in df.columns):
        prefix = "_" + prefix
    hashed = [F.col(f.name) for f in df.schema.fields if not _contains_map(f.dataType)]
    parts = [part for c in hashed for part in (c.isNull(), c)]
    names = [f"{prefix}_high", f"{prefix}_low"]
    hashes = F.xxhash64(F.lit(1), *parts), F.xxhash64(F.lit(2), *reversed(parts))
    return rows.withColumns(dict(zip(names, hashes))), names


def _by_fingerprint(rows: DataFrame, names: list[str]) -> DataFrame:
    """Each fingerprint with its number of rows ``_k`` and their missing cells ``_missing``.

    Written to the shared checkpoint folder: it is read several times, and is far
    narrower than the table.
    """
    shared_folder(rows.sparkSession)
    missing = missing_in_row(rows.drop(*names)).cast("bigint")
    prints = rows.select(*names, missing.alias("_missing")).groupBy(*names)
    return prints.agg(F.count(F.lit(1)).alias("_k"), F.sum("_missing").alias("_missing")).checkpoint()


def _repeated_rows(rows: DataFrame, names: list[str], prints: DataFrame) -> DataFrame:
    """The rows whose fingerprint occurs at least twice in ``prints``.

    Up to ``BROADCAST_PRINTS`` such fingerprints are sent to every task, so that no
    row moves before it is known to matter.  Beyond that only the ``FREQUENT`` most
    frequent ones are, and the others are joined by fingerprint: none of them holds
    more than a thousandth of the table.
    """
    repeated = prints.where(F.col("_k") >= 2)
    keys = repeated.select(*names)
    if repeated.count() <= BROADCAST_PRINTS:
        return rows.join(F.broadcast(keys), names, "left_semi").drop(*names)
    frequent = repeated.orderBy(F.desc("_k"), *names).limit(FREQUENT).select(*names)
    others = keys.join(F.broadcast(frequent), names, "left_anti")
    found = rows.join(F.broadcast(frequent), names, "left_semi")
    return found.unionByName(rows.join(F.broadcast(frequent), names, "left_anti").join(others, names, "left_semi")).drop(*names)


def duplicate_row_groups(df: DataFrame) -> DataFrame:
    """Each distinct row occurring at least twice, with ``occurrences``."""
    rows, names = with_fingerprint(df)
    repeated = _repeated_rows(rows, names, _by_fingerprint(rows, names))
    return repeated.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("occurrences")).where(F.col("occurrences") >= 2)


def missing_in_row(df: DataFrame) -> Column:
    """Number of null cells in a row (NaN already nulled)."""
    flags = [F.col(c).isNull().cast("int") for c in df.columns]
    return sum(flags[1:], flags[0]) if flags else F.lit(0)


def table_counts(df: DataFrame) -> DataFrame:
    """One row: ``rows``, ``columns``, ``missing_cells`` and ``duplicate_rows``.

    Row and missing-cell counts are sums over the fingerprints, duplicates are
    ``sum(k - 1)`` over the groups of equal rows.
    """
    rows, names = with_fingerprint(df)
    prints = _by_fingerprint(rows, names)
    nothing = F.lit(0).cast("bigint")
    cells = prints.select(F.col("_k").alias("rows"), F.col("_missing").alias("missing_cells"), nothing.alias("duplicate_rows"))
    groups = _repeated_rows(rows, names, prints).groupBy(*df.columns).agg((F.count(F.lit(1)) - 1).alias("duplicate_rows"))
    copies = groups.select(nothing.alias("rows"), nothing.alias("missing_cells"), "duplicate_rows")
    total = lambda name: F.coalesce(F.sum(name), F.lit(0)).cast("bigint").alias(name)
    return cells.unionByName(copies).agg(*map(total, ("rows", "missing_cells", "duplicate_rows"))).select(
        "rows", F.lit(len(df.columns)).cast("bigint").alias("columns"), "missing_cells", "duplicate_rows"
    )


def counts_from_groups(groups: DataFrame, count_col: str) -> DataFrame:
    """Table counts from grouped rows (distinct rows with their ``count_col``)."""
    k = F.col(count_col)
    rows_only = groups.drop(count_col)
    return groups.agg(
        F.coalesce(F.sum(k), F.lit(0)).cast("bigint").alias("rows"),
        F.lit(len(rows_only.columns)).cast("bigint").alias("columns"),
        F.coalesce(F.sum(k * missing_in_row(rows_only)), F.lit(0)).cast("bigint").alias("missing_cells"),
        F.coalesce(F.sum(k - 1), F.lit(0)).cast("bigint").alias("duplicate_rows"),
    )


def merge_groups(groups: DataFrame, count_col: str) -> DataFrame:
    """Re-group grouped rows, adding the counts of equal rows."""
    keys = [c for c in groups.columns if c != count_col]
    return _grouped(groups, keys, F.sum(count_col).cast("bigint").alias(count_col))


def duplicate_rows(df: DataFrame) -> DataFrame:
    """One row: ``duplicate_row_count`` and its share of all rows."""
    return table_counts(df).select(
        F.col("duplicate_rows").alias("duplicate_row_count"),
        share("duplicate_rows", "rows").alias("duplicate_percentage"),
    )
