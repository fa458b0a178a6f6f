"""Stored profiles of CSV files, kept up to date by profiling only what changed.

The store is a table of full profiles, each with the modification time of the file
version it describes.  A refresh appends the profiles that are missing; readers
take each file's latest.  A profile never changes once written, so a rerun after
a stop finds what is done, parses only the rest and can't disturb other files.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabprofile.plans.stored_files import KEY, nested_profiles
from tabprofile.session import job_folder
from tabprofile.sources.tables import read_table


def due_files(files: DataFrame, runs: DataFrame) -> DataFrame:
    """Files that need a profile, as ``stored_filename, modified_at, reason``.

    ``runs`` is the log of profile runs; unfinished runs made no profile.
    """
    latest = runs.where(F.col("profiled_at").isNotNull()).groupBy(KEY).agg(F.max("profiled_at").alias("_latest"))
    reason = F.when(F.col("_latest").isNull(), "new").when(F.col("_latest") < F.col("modified_at"), "changed")
    return files.select(KEY, "modified_at").join(latest, KEY, "left").select(KEY, "modified_at", reason.alias("reason")).where("reason is not null")


def stored_profiles(spark: SparkSession, path: str) -> DataFrame | None:
    """All profiles in a store, superseded ones too; nothing before the first refresh."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


def current_profiles(spark: SparkSession, path: str) -> DataFrame | None:
    """The latest profile of every file in a store."""
    stored = stored_profiles(spark, path)
    newest = Window.partitionBy(KEY).orderBy(F.desc("modified_at"))
    return stored and stored.withColumn("_place", F.row_number().over(newest)).where("_place = 1").drop("_place")


def refresh(files: DataFrame, due: DataFrame, path: str) -> DataFrame:
    """Profile the due files that the store at ``path`` lacks in their current version; return all due profiles."""
    spark, version = files.sparkSession, [KEY, "modified_at"]
    stored = stored_profiles(spark, path)
    missing = due.select(*version) if stored is None else due.select(*version).join(stored.select(*version), version, "left_anti")
    made = nested_profiles(files.join(missing, version, "left_semi"))
    missing.join(made, KEY).write.mode("append").parquet(path)
    return due.join(spark.read.parquet(path).dropDuplicates(version), version)


def refresh_file_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Profile every stored file that is new or has changed since its last profile, and no other."""
    files = read_table(spark, root, "stored_files")
    path = f"{job_folder(spark, 'refresh_file_profiles', root)}/profiles"
    profiles = refresh(files, due_files(files, read_table(spark, root, "file_profiles")), path)
    return profiles.select(
        KEY, "reason", "error", "row_count", F.col("column_count").cast("int").alias("column_count"), "duplicate_row_count", "quality.score"
    )
