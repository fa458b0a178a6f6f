"""Admission of incoming uploads: names, types and sizes, and CSV readability.

Admission never parses content: it checks the file name, the declared content
type and the byte length.  Readability is checked separately, on the accepted
uploads only, so broken files are known before anyone profiles them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprofile.functions import names as N
from tabprofile.sources.tables import read_table


def admission(uploads: DataFrame, limit: int = N.MAX_UPLOAD_BYTES) -> DataFrame:
    """Every upload with ``original_filename, content_type, size_bytes, accepted, error``."""
    name = N.base_name(F.col("filename"))
    size = F.octet_length("content").cast("bigint")
    staged = uploads.select(
        "upload_id",
        name.alias("original_filename"),
        "content_type",
        size.alias("size_bytes"),
    )
    err = N.upload_error(F.col("original_filename"), F.col("content_type"), F.col("size_bytes"), limit)
    return staged.select("*", err.isNull().alias("accepted"), err.alias("error"))


def accepted_uploads(uploads: DataFrame, limit: int = N.MAX_UPLOAD_BYTES) -> DataFrame:
    """The uploads that pass every check, contents included."""
    size = F.octet_length("content").cast("bigint")
    return uploads.where(N.upload_error(N.base_name(F.col("filename")), F.col("content_type"), size, limit).isNull())


def file_admission(spark: SparkSession, root: str) -> DataFrame:
    """Name, extension and content-type check of each upload."""
    up = read_table(spark, root, "uploads")
    name = N.base_name(F.col("filename"))
    err = N.name_and_type_error(name, F.col("content_type"))
    return up.select("upload_id", name.alias("original_filename"), err.isNull().alias("admitted"), err.alias("error"))


def file_size_check(spark: SparkSession, root: str) -> DataFrame:
    """Byte length of each upload against the size limit."""
    up = read_table(spark, root, "uploads")
    size = F.octet_length("content").cast("bigint")
    err = N.size_error(size)
    return up.select("upload_id", size.alias("size_bytes"), err.isNull().alias("within_limit"), err.alias("error"))


def upload_rejection_counts(spark: SparkSession, root: str) -> DataFrame:
    """Uploads per ingest outcome: 'accepted' or the first failing check."""
    adm = admission(read_table(spark, root, "uploads"))
    return adm.groupBy(F.coalesce("error", F.lit("accepted")).alias("outcome")).agg(
        F.count(F.lit(1)).cast("bigint").alias("uploads")
    )
