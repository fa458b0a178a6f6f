"""Per-column counts over a whole table: shape, types, missing and distinct values.

All columns are summarised in one aggregation, so the number of scans does not
grow with the width of the table.  Results come back as one row per column by
building an array of per-column structs inside the aggregate and ``inline``-ing
it, which keeps everything on the executors.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabprofile.functions.labels import INTEGRAL_TYPES, is_numeric_type
from tabprofile.functions.missing import is_floating, is_missing
from tabprofile.functions.rounding import share


def table_shape(df: DataFrame) -> DataFrame:
    """One row: ``row_count`` (every row) and ``column_count`` (top-level columns)."""
    return df.agg(
        F.count(F.lit(1)).cast("bigint").alias("row_count"),
        F.lit(len(df.columns)).cast("int").alias("column_count"),
    )


def missing_count_exprs(df: DataFrame) -> list[Column]:
    return [F.count_if(is_missing(f.name, f.dataType)) for f in df.schema.fields]


def cell_counts(df: DataFrame) -> DataFrame:
    """One row: ``rows``, ``columns`` and ``missing_cells``, without comparing rows."""
    missing = [F.coalesce(m, F.lit(0)) for m in missing_count_exprs(df)]
    return df.agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.lit(len(df.columns)).cast("bigint").alias("columns"),
        sum(missing, F.lit(0)).cast("bigint").alias("missing_cells"),
    )


def _per_column(df: DataFrame, fields: dict[str, Column]) -> Column:
    """Array of one struct per column, with position and name first."""
    structs = []
    for pos, f in enumerate(df.schema.fields):
        parts = [F.lit(pos).cast("int").alias("position"), F.lit(f.name).alias("name")]
        parts += [expr_for(pos, f).alias(alias) for alias, expr_for in fields.items()]
        structs.append(F.struct(*parts))
    return F.array(*structs)


def missing_counts(df: DataFrame) -> DataFrame:
    """Per column: ``missing_count`` (null or NaN) and its share of all rows."""
    per_col = _per_column(
        df,
        {"missing_count": lambda pos, f: F.count_if(is_missing(f.name, f.dataType))},
    )
    agg = df.agg(F.count(F.lit(1)).alias("_rows"), per_col.alias("_cols"))
    return agg.select("_rows", F.inline("_cols")).select(
        "position",
        "name",
        F.col("missing_count").cast("bigint").alias("missing_count"),
        share("missing_count", "_rows").alias("missing_percentage"),
    )


def _label_expr(dtype: T.DataType, missing: Column) -> Column:
    has_missing = missing > 0
    if isinstance(dtype, INTEGRAL_TYPES):
        return F.when(has_missing, "float64").otherwise("int64")
    if isinstance(dtype, (T.FloatType, T.DoubleType, T.DecimalType)):
        return F.lit("float64")
    if isinstance(dtype, T.BooleanType):
        return F.when(has_missing, "object").otherwise("bool")
    if isinstance(dtype, (T.DateType, T.TimestampType, T.TimestampNTZType)):
        return F.lit("datetime64[ns]")
    return F.lit("object")


def column_types(df: DataFrame) -> DataFrame:
    """Per column: profile ``data_type`` label and whether it is numeric."""
    per_col = _per_column(
        df,
        {
            "data_type": lambda pos, f: _label_expr(
                f.dataType, F.count_if(is_missing(f.name, f.dataType))
            ),
            "is_numeric": lambda pos, f: F.lit(is_numeric_type(f.dataType)),
        },
    )
    return df.agg(per_col.alias("_cols")).select(F.inline("_cols"))


def distinct_key(name: str, dtype: T.DataType) -> Column:
    """The value compared when counting distinct values: NaN is missing, -0.0 is 0.0."""
    c = F.col(name)
    if is_floating(dtype):
        return F.when(~F.isnan(c), c + F.lit(0.0).cast(dtype))
    if isinstance(dtype, T.MapType):
        return F.array_sort(F.map_entries(c))
    return c


# Values that one bitmap of Spark's bitmap functions covers, and the most bitmaps
# a column may take: together they bound an aggregation buffer to 64 KiB a column.
BITMAP_VALUES, BITMAPS = 32768, 16


def _as_number(name: str, dtype: T.DataType) -> Column | None:
    """The value as a whole number, where its type is one underneath; else None."""
    if isinstance(dtype, T.DateType):
        return F.unix_date(F.col(name)).cast("bigint")
    if isinstance(dtype, (T.BooleanType, *INTEGRAL_TYPES)):
        return F.col(name).cast("bigint")
    return None


def _bitmap_starts(df: DataFrame) -> dict[str, tuple[int, int]]:
    """Smallest value and number of bitmaps for each column whose values lie close together."""
    numbers = {f.name: _as_number(f.name, f.dataType) for f in df.schema.fields}
    numbers = {name: number for name, number in numbers.items() if number is not None}
    if not numbers:
        return {}
    ends = df.agg(*[end(number) for number in numbers.values() for end in (F.min, F.max)]).first()
    known = {name: (ends[2 * i], ends[2 * i + 1]) for i, name in enumerate(numbers)}
    needed = {name: (low, (high - low) // BITMAP_VALUES + 1) for name, (low, high) in known.items() if low is not None}
    return {name: (low, count) for name, (low, count) in needed.items() if count <= BITMAPS}


def _marked_values(number: Column, low: int, bitmaps: int) -> Column:
    """Distinct values of ``number`` from ``low`` on, counted by marking each in a bitmap."""
    place = number - F.lit(low).cast("bigint")
    within = lambda i: F.when(F.floor(place / BITMAP_VALUES) == i, place % BITMAP_VALUES)
    return sum((F.bitmap_count(F.bitmap_construct_agg(within(i))) for i in range(bitmaps)), F.lit(0).cast("bigint"))


def unique_counts(df: DataFrame) -> DataFrame:
    """Per column: ``unique_count``, exact distinct non-missing values.

    Whole numbers, dates and booleans that span at most half a million values are
    marked in bitmaps: one pass over the rows as they are, and buffers of a fixed
    size.  Every other column is grouped by itself and reads nothing else: a task then
    holds the distinct values of one column, not of all, and ships each of them once,
    so that a hot value never piles up in one reducer.
    """
    starts = _bitmap_starts(df)

    def counted(names: list[str], count) -> DataFrame:
        fields = [(i, f) for i, f in enumerate(df.schema.fields) if f.name in names]
        structs = [F.struct(F.lit(i).cast("int").alias("position"), F.lit(f.name).alias("name"), count(f).cast("bigint").alias("unique_count")) for i, f in fields]
        return df.agg(F.array(*structs).alias("_cols")).select(F.inline("_cols"))

    marked = lambda f: _marked_values(_as_number(f.name, f.dataType), *starts[f.name])
    listed = lambda f: F.count_distinct(distinct_key(f.name, f.dataType))
    others = [c for c in df.columns if c not in starts]
    parts = ([counted(list(starts), marked)] if starts else []) + [counted([c], listed) for c in others]
    return reduce(DataFrame.unionByName, parts)


def sketch_key(name: str, dtype: T.DataType) -> Column:
    """The value in a form the HLL sketch accepts (integer or text), equal
    exactly when the values are equal: NaN is missing, -0.0 is 0.0, arrays and
    other nested values compare by their JSON text."""
    c = F.col(name)
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return c.cast("bigint")
    if isinstance(dtype, (T.StringType, T.BinaryType)):
        # Sketches skip empty text, which is a value here.
        return F.concat(F.lit("="), c if isinstance(dtype, T.StringType) else F.hex(c))
    if isinstance(dtype, (T.ArrayType, T.MapType, T.StructType)):
        return F.to_json(distinct_key(name, dtype))
    return distinct_key(name, dtype).cast("string")


def approx_unique_counts(df: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Per column: HyperLogLog estimate of distinct non-missing values.

    A DataSketches HLL sketch with 2^14 registers per column has a relative
    standard error near 0.8%, so estimates land within 5% of the exact count
    with overwhelming probability; small counts are exact.  Sketches are
    fixed-size binary buffers merged map-side, so memory does not grow with
    the data and a hot value costs nothing extra.
    """
    per_col = _per_column(
        df,
        {
            "unique_count_estimate": lambda pos, f: F.coalesce(
                F.hll_sketch_estimate(F.hll_sketch_agg(sketch_key(f.name, f.dataType), lg_config_k)),
                F.lit(0),
            ).cast("bigint")
        },
    )
    return df.agg(per_col.alias("_cols")).select(F.inline("_cols"))
