"""What changed between the versions of a catalogued CSV file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabprofile.functions.rounding import share
from tabprofile.operators import file_columns as fc
from tabprofile.operators.file_profiles import typed_files
from tabprofile.plans.stored_files import KEY
from tabprofile.sources.tables import read_table

# Stretches of ids in which a dataset's versions are put in order at once.
STRETCHES = 4096


def with_previous(entries: DataFrame, name: str, order: str, *values: str) -> DataFrame:
    """Each row with the row before it under the same ``name``, as ``previous_`` columns; first rows go.

    A name can have any number of rows.  They are ordered in stretches of
    ``order``, a unique number; a stretch takes its first predecessor from the
    last row of the one before it.
    """
    taken = [order, *values]
    low, high = entries.agg(F.min(order), F.max(order)).first()
    width = max(((high or 0) - (low or 0)) // STRETCHES, 0) + 1
    part = F.floor((F.col(order) - F.lit(low or 0)) / F.lit(width))
    parts = entries.withColumn("_part", part).withColumn("_row", F.struct(*taken))
    last = parts.groupBy(name, "_part").agg(F.max_by("_row", order).alias("_row"))
    carried = last.select(name, "_part", F.lag("_row").over(Window.partitionBy(name).orderBy("_part")).alias("_carried"))
    inside = F.lag("_row").over(Window.partitionBy(name, "_part").orderBy(order))
    both = parts.withColumn("_inside", inside).join(carried, [name, "_part"]).withColumn("_before", F.coalesce("_inside", "_carried"))
    return both.where("_before is not null").select(*entries.columns, *[F.col(f"_before.{c}").alias(f"previous_{c}") for c in taken])


def file_columns(files: DataFrame) -> DataFrame:
    """Name, type and missing share of every column of the readable files; one row per file, in an array."""
    typed = typed_files(files, KEY).where("error is null")
    missing = lambda i: F.size(F.filter(F.col("rows"), lambda r: fc.is_missing_cell(F.get(r, i))))
    column = lambda name, i: F.struct(
        name.alias("name"), fc.label(F.get("kinds", i)).alias("data_type"), share(missing(i), F.size("rows")).alias("missing_percentage")
    )
    return typed.select(KEY, F.transform("header", column).alias("columns"))


def version_changes(catalog: DataFrame, files: DataFrame) -> DataFrame:
    """Columns added, removed or retyped from each readable version of a dataset to the next.

    Entries with equal names are versions of one dataset, in the order of their
    ids.  Only files of datasets with several entries are read.
    """
    entries = catalog.where(F.col(KEY).isNotNull()).select("id", "original_filename", KEY)
    several = entries.groupBy("original_filename").count().where("count > 1")
    entries = entries.join(several.select("original_filename"), "original_filename", "left_semi")
    columns = file_columns(files.join(entries, KEY, "left_semi"))
    readable = entries.join(columns.select(KEY), KEY, "left_semi")
    pairs = with_previous(readable, "original_filename", "id", KEY)

    new = pairs.select("id", "previous_id", KEY).join(columns, KEY).select("id", "previous_id", F.lit(True).alias("new"), F.inline("columns"))
    old = pairs.select("id", "previous_id", F.col(f"previous_{KEY}").alias(KEY)).join(columns, KEY)
    old = old.select("id", "previous_id", F.lit(False).alias("new"), F.inline("columns"))
    side = lambda new: F.max(F.when(F.col("new") == new, F.struct("data_type", "missing_percentage")))
    both = new.unionByName(old).groupBy("id", "previous_id", "name").agg(side(True).alias("now"), side(False).alias("before"))
    change = (
        F.when(F.col("before").isNull(), "added")
        .when(F.col("now").isNull(), "removed")
        .when(F.col("now.data_type") != F.col("before.data_type"), "type_changed")
    )
    return both.select(
        "id", "name", "previous_id", change.alias("change"),
        F.col("before.data_type").alias("previous_data_type"), F.col("now.data_type").alias("data_type"),
        F.col("before.missing_percentage").alias("previous_missing_percentage"), F.col("now.missing_percentage").alias("missing_percentage"),
    )


def dataset_version_changes(spark: SparkSession, root: str) -> DataFrame:
    """Compare the columns of every version of a catalogued file with the version before it."""
    return version_changes(read_table(spark, root, "dataset_catalog"), read_table(spark, root, "stored_files"))
