"""Profiles of many parsed CSV files at once.

Files are dealt to tasks once, by name.  There every file is parsed, its columns
are typed, and its records and cells become rows.  All that follows is grouped by
file, file and record, or file and column, which needs no further shuffle:

* equal records meet by a 128-bit fingerprint of their typed cells;
* sorting the cells of all columns at once puts equal values side by side and
  gives every value its rank, from which the quartiles are read.

A file's own facts (error, header, types, first records) travel as one more record
in front of the others, so that nothing is parsed twice and empty files stay.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabprofile.functions.rounding import round2
from tabprofile.functions.staging import staged
from tabprofile.operators import file_columns as fc
from tabprofile.operators.quantiles import is_outlier, lerp
from tabprofile.sources.csv_text import parse_files

QUARTILES = {"first_quartile": 0.25, "median": 0.5, "third_quartile": 0.75}


def typed_files(files: DataFrame, key: str, moments: bool = False) -> DataFrame:
    """Parsed files as ``key, error, header, column_count, rows, kinds``; only ``error`` is set for unreadable ones.

    With ``moments``, one more column has the mean and standard deviation of every
    numeric column.  Both add up in the order of the records, so that ties in
    rounding fall the same way every time.
    """
    parsed = parse_files(files.select(key, "content"))
    positions = F.sequence(F.lit(0), F.col("column_count") - 1)
    sliced = F.when(F.col("column_count") > 0, F.transform(positions, lambda j: fc.column_cells(F.col("rows"), j)))
    plain = (key, "error", "header", "column_count", "rows")
    columns = staged(parsed, *plain, sliced.alias("_columns"))
    if not moments:
        return staged(columns, *plain, F.transform("_columns", fc.infer_kind).alias("kinds"))
    typed = staged(columns, *plain, "_columns", F.transform("_columns", fc.infer_kind).alias("kinds"))
    numbers = lambda cells: F.filter(F.transform(cells, fc.numeric_cell), lambda x: x.isNotNull())
    numeric = F.zip_with("kinds", "_columns", lambda kind, cells: F.when(kind.isin(fc.NUMERIC_LABELS), numbers(cells)))
    valued = staged(typed, *plain, "kinds", numeric.alias("_numbers"))
    size = lambda v: F.nullif(F.size(v), F.lit(0)).cast("double")
    means = F.transform("_numbers", lambda v: F.struct(v.alias("v"), (F.aggregate(v, F.lit(0.0), lambda a, x: a + x) / size(v)).alias("mean")))
    averaged = staged(valued, *plain, "kinds", means.alias("_means"))
    spread = lambda m: F.aggregate(m["v"], F.lit(0.0), lambda a, x: a + (x - m["mean"]) * (x - m["mean"])) / size(m["v"])
    both = F.transform("_means", lambda m: F.struct(m["mean"].alias("mean"), F.sqrt(spread(m)).alias("deviation")))
    return staged(averaged, *plain, "kinds", both.alias("moments"))


def _records(typed: DataFrame, key: str, *about: str) -> DataFrame:
    """One row per data record with its typed cells and fingerprint, and one in front with the file's own facts."""
    facts = F.struct("error", "header", "column_count", "kinds", *about)
    front = F.struct(F.lit(None).cast("int").alias("row"), F.lit(None).cast("array<string>").alias("fields"), facts.alias("about"))
    no_facts = F.when(F.lit(False), facts)
    rest = F.transform("rows", lambda r, i: F.struct(i.alias("row"), r.alias("fields"), no_facts.alias("about")))
    every = typed.select(key, "kinds", F.inline(F.concat(F.array(front), F.coalesce(rest, F.slice(F.array(front), 1, 0)))))
    typed_cells = F.when(F.col("row").isNotNull(), F.zip_with("kinds", "fields", fc.canonical_cell))
    known = staged(every, key, "kinds", "row", "fields", "about", typed_cells.alias("values"))
    missing = F.size("values") - F.size(F.array_compact("values"))
    text = F.to_json("values")
    return staged(known, key, "kinds", "row", "fields", "about", "values", missing.cast("bigint").alias("missing"),
                  F.xxhash64(text).alias("print"), F.xxhash64(F.lit(1), text).alias("print2"))


def table_counts(files: DataFrame, key: str) -> DataFrame:
    """Per file ``error, rows, columns, missing_cells, duplicate_rows``; all but ``error`` are null for unreadable files."""
    records = _records(typed_files(files, key), key)
    equal = records.groupBy(key, "print", "print2", F.col("row").isNull().alias("front")).agg(
        F.count("row").alias("n"), F.sum("missing").alias("missing"), F.first("about", True).alias("about")
    )
    whole = equal.groupBy(key).agg(
        F.first("about", True).alias("about"), F.sum("n").alias("rows"), F.sum(F.when(~F.col("front"), F.col("missing"))).alias("missing"),
        F.count_if(~F.col("front")).alias("different"),
    )
    ok = F.col("about.error").isNull()
    return whole.select(
        key,
        F.col("about.error").alias("error"),
        F.when(ok, F.col("rows")).alias("rows"),
        F.col("about.column_count").cast("bigint").alias("columns"),
        F.when(ok, F.coalesce("missing", F.lit(0))).alias("missing_cells"),
        F.when(ok, F.col("rows") - F.col("different")).alias("duplicate_rows"),
    )


def _ranked_cells(records: DataFrame, key: str) -> DataFrame:
    """One row per cell with its kind, number, rank among its column's cells and whether it is the first of equals."""
    cells = records.select(
        key, "row", "about", "again", F.posexplode_outer(F.arrays_zip("kinds", "values", "fields")).alias("position", "cell")
    )
    number = F.when(F.col("cell.values").isNotNull() & F.col("cell.kinds").isin(fc.NUMERIC_LABELS), F.col("cell.fields").try_cast("double"))
    flat = cells.select(key, "position", "about", "again", F.col("cell.values").alias("value"), number.alias("number"))
    in_order = Window.partitionBy(key, "position").orderBy(F.col("value").isNull(), "number", "value")
    return flat.select(
        "*",
        (F.row_number().over(in_order) - 1).alias("rank"),
        (F.col("value").isNotNull() & ~F.col("value").eqNullSafe(F.lag("value").over(in_order))).alias("new"),
        F.count("value").over(Window.partitionBy(key, "position")).alias("n"),
    )


def _quartiles(key: str) -> list[Column]:
    """Quartiles of every column, next to each of its cells, from the cells at the two ranks around them."""
    column = Window.partitionBy(key, "position")
    found = []
    for name, share in QUARTILES.items():
        place = (F.col("n") - 1) * F.lit(share)
        at = lambda rank: F.max(F.when(F.col("rank") == rank, F.col("number"))).over(column)
        low, high = at(F.floor(place)), at(F.ceil(place))
        middle = F.when(low == high, low).otherwise((low + high) / 2)
        found.append((middle if share == 0.5 else lerp(low, high, place - F.floor(place))).alias(name))
    return found


def profiles(files: DataFrame, key: str, *about: tuple[str, Column]) -> DataFrame:
    """Per file ``error, header, row_count, column_count, duplicate_row_count, columns`` and further facts.

    ``columns`` has one struct per header column with its counts and, for numeric
    columns with values, ``numeric_statistics``.  ``about`` are more columns to
    compute from a typed file.  Unreadable files have their ``error`` alone.
    """
    names = ["moments", *[name for name, _ in about]]
    typed = staged(typed_files(files, key, moments=True), key, "error", "header", "column_count", "rows", "kinds", "moments", *[c.alias(n) for n, c in about])
    same = Window.partitionBy(key, "print", "print2", F.col("row").isNull()).orderBy("row")
    records = _records(typed, key, *names).withColumn("again", F.row_number().over(same) > 1)
    cells = _ranked_cells(records, key)

    reach = F.lit(1.5) * (F.col("third_quartile") - F.col("first_quartile"))
    fences = F.col("first_quartile") - reach, F.col("third_quartile") + reach
    fenced = cells.select("*", *_quartiles(key))
    columns = fenced.groupBy(key, "position").agg(
        F.first("about", True).alias("about"),
        F.count("*").alias("cells"),
        F.count_if(F.col("value").isNull()).alias("missing_count"),
        F.count_if("new").alias("unique_count"),
        F.count_if("again").alias("again"),
        F.count("number").alias("numbers"),
        F.min("number").alias("minimum"),
        F.max("number").alias("maximum"),
        F.count_if(F.col("number").isNotNull() & is_outlier(F.col("number"), *fences)).alias("outliers"),
        *[F.max(q).alias(q) for q in QUARTILES],
    )
    summary = F.struct("position", "cells", "missing_count", "unique_count", "numbers", "minimum", "maximum", *QUARTILES, "outliers")
    real = F.col("position").isNotNull()
    tables = columns.groupBy(key).agg(
        F.first("about", True).alias("about"),
        F.array_sort(F.collect_list(F.when(real, summary))).alias("measured"),
        F.coalesce(F.max(F.when(real, F.col("cells"))), F.lit(0)).alias("row_count"),
        F.coalesce(F.max(F.when(F.col("position") == 0, F.col("again"))), F.lit(0)).alias("duplicate_row_count"),
    )
    facts = staged(tables, key, "measured", "row_count", "duplicate_row_count", *[F.col(f"about.{n}").alias(n) for n in ("error", "header", "column_count", "kinds", *names)])
    zero = F.lit(0).cast("bigint")

    def column(name: Column, i: Column) -> Column:
        kind, own, moments = (F.get(F.col(c), i) for c in ("kinds", "measured", "moments"))
        statistics = F.struct(
            own["minimum"].alias("minimum"),
            own["maximum"].alias("maximum"),
            round2(moments["mean"]).alias("mean"),
            round2(own["median"]).alias("median"),
            round2(moments["deviation"]).alias("standard_deviation"),
            round2(own["first_quartile"]).alias("first_quartile"),
            round2(own["third_quartile"]).alias("third_quartile"),
            own["outliers"].alias("outlier_count"),
            round2(own["outliers"] / own["numbers"] * F.lit(100.0)).alias("outlier_percentage"),
        )
        return F.struct(
            i.alias("column_position"),
            name.alias("name"),
            fc.label(kind).alias("data_type"),
            kind.isin(fc.NUMERIC_LABELS).alias("is_numeric"),
            *[F.coalesce(own[c], zero).alias(c) for c in ("cells", "missing_count", "unique_count")],
            F.when(own["numbers"] > 0, statistics).alias("numeric_statistics"),
        )

    ok = F.col("error").isNull()
    return staged(
        facts, key, "error", "header", "column_count", *names[1:],
        F.when(ok, F.col("row_count")).alias("row_count"),
        F.when(ok, F.col("duplicate_row_count")).alias("duplicate_row_count"),
        F.transform("header", column).alias("columns"),
    )
