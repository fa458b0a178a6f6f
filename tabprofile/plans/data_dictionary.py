"""A data dictionary of the catalog: what each column name holds over all files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprofile.functions.rounding import share
from tabprofile.functions.staging import staged
from tabprofile.operators import file_columns as fc
from tabprofile.operators.file_profiles import typed_files
from tabprofile.plans.stored_files import KEY
from tabprofile.sources.tables import read_table


def column_dictionary(catalog: DataFrame, files: DataFrame) -> DataFrame:
    """One row per column name of the readable catalogued files, which are parsed once each.

    Every column of a file gives one row with its counts and one for each of its
    distinct texts.  Grouping by name and text first spreads a name that most files
    have over all tasks.
    """
    listed = files.join(catalog.select(KEY), KEY, "left_semi")
    typed = typed_files(listed.select(KEY, "content"), KEY).where("error is null")
    column = lambda name, i: F.struct(name.alias("name"), fc.label(F.get("kinds", i)).alias("data_type"), fc.column_cells(F.col("rows"), i).alias("_cells"))
    columns = typed.select(F.inline(F.transform("header", column)))
    present = staged(columns, "name", "data_type", F.size("_cells").alias("cells"), F.filter("_cells", lambda c: ~fc.is_missing_cell(c)).alias("_present"))
    texts = F.concat(F.array(F.lit(None).cast("string")), F.array_distinct("_present"))
    rows = present.select("name", "data_type", "cells", (F.col("cells") - F.size("_present")).alias("missing"), F.posexplode(texts).alias("_place", "_text"))
    counts = F.col("_place") == 0
    by_text = rows.groupBy("name", "_text").agg(
        F.count_if(counts).alias("files"), F.collect_set(F.when(counts, F.col("data_type"))).alias("types"),
        F.sum(F.when(counts, F.col("cells")).otherwise(0)).alias("cells"), F.sum(F.when(counts, F.col("missing")).otherwise(0)).alias("missing_count"),
    )
    by_name = by_text.groupBy("name").agg(
        F.sum("files").alias("file_count"), F.array_sort(F.flatten(F.collect_set("types"))).alias("data_types"),
        F.sum("cells").alias("cells"), F.sum("missing_count").alias("missing_count"), F.count("_text").alias("unique_count"),
    )
    return by_name.select("name", "file_count", "data_types", "cells", "missing_count", share("missing_count", "cells").alias("missing_percentage"), "unique_count")


def catalog_columns(spark: SparkSession, root: str) -> DataFrame:
    """For every column name in the catalog: its files, types, missing cells and distinct texts."""
    return column_dictionary(read_table(spark, root, "dataset_catalog"), read_table(spark, root, "stored_files"))
