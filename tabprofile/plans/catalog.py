"""The dataset catalog: listing, lookups, integrity and request resolution.

The catalog is a table of entries ``id, original_filename, stored_filename,
content_type, size_bytes``; the store listing is a table of stored files.
Lookups over many ids are joins; a heavily requested id is spread by adaptive
execution's skew handling, and repeated ids collapse in map-side aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprofile.sources.tables import read_table

PUBLIC_FIELDS = ["id", "original_filename", "content_type", "size_bytes"]
NOT_FOUND = "Dataset not found"
NO_FILE = "Dataset has no uploaded file"
FILE_GONE = "Dataset file not found"
MAX_FILENAME_CHARS = 255
MAX_CONTENT_TYPE_CHARS = 100


def list_entries(catalog: DataFrame) -> DataFrame:
    """Every entry with its public fields (the stored name is internal)."""
    return catalog.select(*PUBLIC_FIELDS)


def lookup(ids: DataFrame, catalog: DataFrame) -> DataFrame:
    """Entry fields for each distinct ``dataset_id``, or 'Dataset not found'."""
    distinct_ids = ids.select("dataset_id").distinct()
    entries = catalog.select(F.col("id").alias("dataset_id"), "original_filename", "content_type", "size_bytes", F.lit(True).alias("_found"))
    return distinct_ids.join(entries, "dataset_id", "left").select(
        "dataset_id",
        "original_filename",
        "content_type",
        "size_bytes",
        F.when(F.col("_found").isNull(), NOT_FOUND).alias("error"),
    )


def integrity(catalog: DataFrame, stored: DataFrame) -> DataFrame:
    """One row per entry and failed check."""
    named = catalog.where(F.col("stored_filename").isNotNull())
    repeated = (
        named.groupBy("stored_filename").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("stored_filename")
    )
    repeated_ids = named.join(repeated, "stored_filename", "left_semi").select(
        "id", F.lit("stored_filename_repeated").alias("failed_check")
    )
    too_long = catalog.select(
        "id",
        F.array_compact(
            F.array(
                F.when(F.char_length("original_filename") > MAX_FILENAME_CHARS, "original_filename_too_long"),
                F.when(F.char_length("content_type") > MAX_CONTENT_TYPE_CHARS, "content_type_too_long"),
            )
        ).alias("_checks"),
    ).select("id", F.explode("_checks").alias("failed_check"))
    missing = named.join(stored.select("stored_filename"), "stored_filename", "left_anti").select(
        "id", F.lit("stored_file_missing").alias("failed_check")
    )
    return repeated_ids.unionByName(too_long).unionByName(missing)


def orphans(stored: DataFrame, catalog: DataFrame) -> DataFrame:
    """Stored files no entry refers to."""
    referenced = catalog.where(F.col("stored_filename").isNotNull()).select("stored_filename")
    files = stored.select("stored_filename", "modified_at", F.octet_length("content").cast("bigint").alias("size_bytes"))
    return files.join(referenced, "stored_filename", "left_anti")


def stale_profiles(stored: DataFrame, profiles: DataFrame) -> DataFrame:
    """Stored files changed after their latest finished profile."""
    latest = profiles.groupBy("stored_filename").agg(F.max("profiled_at").alias("profiled_at"))
    files = stored.select("stored_filename", "modified_at")
    return files.join(latest, "stored_filename").where("profiled_at < modified_at").select("stored_filename", "modified_at", "profiled_at")


def resolve(requests: DataFrame, catalog: DataFrame, stored: DataFrame) -> DataFrame:
    """Whether each distinct request's dataset can be profiled, or why not."""
    reqs = requests.dropDuplicates(["request_id"]).select("request_id", "dataset_id", "requested_at")
    entries = catalog.select(F.col("id").alias("dataset_id"), "stored_filename", F.lit(True).alias("_entry"))
    listing = stored.select("stored_filename", F.lit(True).alias("_file"))
    joined = reqs.join(entries, "dataset_id", "left").join(listing, "stored_filename", "left")
    error = (
        F.when(F.col("_entry").isNull(), NOT_FOUND)
        .when(F.col("stored_filename").isNull(), NO_FILE)
        .when(F.col("_file").isNull(), FILE_GONE)
    )
    return joined.select(
        "request_id",
        "dataset_id",
        "requested_at",
        "stored_filename",
        error.isNull().alias("ready"),
        error.alias("error"),
    )


def list_catalog(spark: SparkSession, root: str) -> DataFrame:
    return list_entries(read_table(spark, root, "dataset_catalog"))


def lookup_datasets(spark: SparkSession, root: str) -> DataFrame:
    """Catalog entry of every requested dataset id."""
    return lookup(read_table(spark, root, "profile_requests"), read_table(spark, root, "dataset_catalog"))


def catalog_integrity(spark: SparkSession, root: str) -> DataFrame:
    return integrity(read_table(spark, root, "dataset_catalog"), read_table(spark, root, "stored_files"))


def catalog_profile_freshness(spark: SparkSession, root: str) -> DataFrame:
    """Stored files whose latest profile no longer describes them."""
    return stale_profiles(read_table(spark, root, "stored_files"), read_table(spark, root, "file_profiles"))


def orphan_stored_files(spark: SparkSession, root: str) -> DataFrame:
    return orphans(read_table(spark, root, "stored_files"), read_table(spark, root, "dataset_catalog"))


def resolve_profile_requests(spark: SparkSession, root: str) -> DataFrame:
    return resolve(
        read_table(spark, root, "profile_requests"),
        read_table(spark, root, "dataset_catalog"),
        read_table(spark, root, "stored_files"),
    )


def preview_catalog(spark: SparkSession, root: str) -> DataFrame:
    """First five catalog entries in id order as JSON records."""
    from tabprofile.operators.preview import preview

    cat = read_table(spark, root, "dataset_catalog").select(
        "id", "original_filename", "stored_filename", "content_type", "size_bytes"
    )
    return preview(cat, ["id"])
