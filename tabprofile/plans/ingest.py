"""Ingest of uploads and registration of catalog entries, batch and restartable.

Both jobs append to a catalog area: a folder holding the tables the jobs own.

* ``store``: stored files ``stored_filename, modified_at, content``;
* ``catalog``: new entries ``id, original_filename, stored_filename,
  content_type, size_bytes``;
* ``readability``: whether each stored upload is a readable CSV table;
* ``quarantine``: rejected inputs with their error;
* ``outcomes``: one row per processed input, the ledger that makes reruns
  idempotent; a batch reads only the part with its own range of keys.

Write order gives crash safety: a plan without content is computed once and
written as ``pending``; then stored bytes, then catalog entries, then the
quarantine and finally the ledger.  Every step skips keys already present, and
ids and stored names are derived from the input key, so a rerun after a stop
at any point adds no file or entry twice.  New ids start above every id in the
existing catalog (given table plus entries appended here); an input's id is
that base plus its key's offset from the batch's smallest key, so ids are
distinct without a global sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprofile.functions import names as N
from tabprofile.plans import ledger
from tabprofile.plans.ledger import read_or_empty
from tabprofile.plans.stored_files import validate
from tabprofile.plans.uploads import accepted_uploads, admission

CATALOG_SCHEMA = (
    "id bigint, original_filename string, stored_filename string, content_type string, "
    "size_bytes bigint"
)
READABILITY_SCHEMA = "upload_id bigint, stored_filename string, valid boolean, error string"
STORE_SCHEMA = "stored_filename string, modified_at timestamp, content binary"

FILENAME_REQUIRED = "original_filename is required"
TYPE_REQUIRED = "content_type is required"
SIZE_REQUIRED = "size_bytes is required"
FILENAME_TOO_LONG = "original_filename is too long"
TYPE_TOO_LONG = "content_type is too long"


def _next_id(base_catalog: DataFrame, appended: DataFrame) -> int:
    ids = base_catalog.select("id").unionByName(appended.select("id"))
    top = ids.agg(F.max("id")).collect()[0][0]
    return 0 if top is None else int(top)


def ingest_uploads(
    uploads: DataFrame,
    base_catalog: DataFrame,
    base_store: DataFrame,
    area: str,
    limit: int = N.MAX_UPLOAD_BYTES,
) -> DataFrame:
    """Admit, store and catalog uploads; returns every upload's outcome."""
    spark = uploads.sparkSession
    paths = {t: f"{area}/{t}" for t in ("store", "catalog", "quarantine", "outcomes", "pending")}
    done = ledger.read_near(uploads, "upload_id", paths["outcomes"], INGEST_OUTCOME_SCHEMA)
    appended = read_or_empty(spark, paths["catalog"], CATALOG_SCHEMA)
    todo = uploads.join(done.select("upload_id"), "upload_id", "left_anti")

    adm = admission(todo, limit)
    base_id = _next_id(base_catalog, appended)
    first_key = todo.agg(F.min("upload_id")).collect()[0][0]
    if first_key is not None:
        name = N.stored_name("upload_id")
        known = appended.select("stored_filename", F.col("id").alias("_known_id"))
        plan = (
            adm.withColumn("_name", F.when(F.col("accepted"), name))
            .join(known, F.col("_name") == F.col("stored_filename"), "left")
            .drop("stored_filename")
            .select(
                "upload_id", "original_filename", "content_type", "size_bytes", "accepted", "error",
                F.when(
                    F.col("accepted"),
                    F.coalesce("_known_id", F.lit(base_id) + (F.col("upload_id") - F.lit(first_key)) + 1),
                ).alias("dataset_id"),
                F.col("_name").alias("stored_filename"),
            )
        )
        clash = plan.where("accepted").join(base_store.select("stored_filename"), "stored_filename", "left_semi")
        if clash.limit(1).count() > 0:
            raise RuntimeError("a derived stored name is already taken in the store")
        plan.write.mode("overwrite").parquet(paths["pending"])
        pending = spark.read.parquet(paths["pending"])
        accepted = pending.where("accepted")

        store = read_or_empty(spark, paths["store"], STORE_SCHEMA)
        # A file's name follows from its upload, so contents are written where they are read.
        written = store.select("stored_filename").join(accepted.select("stored_filename"), "stored_filename", "left_semi")
        new_files = accepted_uploads(todo, limit).select(
            N.stored_name("upload_id").alias("stored_filename"), F.current_timestamp().alias("modified_at"), "content"
        )
        if written.limit(1).count():  # only after a run that stopped half-way
            new_files = new_files.join(written, "stored_filename", "left_anti")
        new_files.write.mode("append").parquet(paths["store"])

        new_entries = accepted.join(appended.select("stored_filename"), "stored_filename", "left_anti").select(
            F.col("dataset_id").alias("id"), "original_filename", "stored_filename", "content_type", "size_bytes"
        )
        new_entries.write.mode("append").parquet(paths["catalog"])

        quarantined = read_or_empty(spark, paths["quarantine"], "upload_id bigint")
        rejects = pending.where(~F.col("accepted")).join(quarantined.select("upload_id"), "upload_id", "left_anti")
        rejects.join(todo.select("upload_id", "received_at", "filename"), "upload_id").select(
            "upload_id", "received_at", "filename", "original_filename", "content_type", "size_bytes", "error"
        ).write.mode("append").parquet(paths["quarantine"])

        ledger.append(pending.select(*INGEST_COLUMNS), "upload_id", paths["outcomes"])

    outcomes = ledger.read_near(uploads, "upload_id", paths["outcomes"], INGEST_OUTCOME_SCHEMA)
    return outcomes.join(uploads.select("upload_id"), "upload_id", "left_semi").select(*INGEST_COLUMNS)


INGEST_COLUMNS = [
    "upload_id", "original_filename", "content_type", "size_bytes", "accepted", "error", "dataset_id",
    "stored_filename",
]
INGEST_OUTCOME_SCHEMA = (
    "upload_id bigint, original_filename string, content_type string, size_bytes bigint, accepted boolean, "
    "error string, dataset_id bigint, stored_filename string"
)

REGISTER_OUTCOME_SCHEMA = (
    "request_id bigint, original_filename string, content_type string, size_bytes bigint, accepted boolean, "
    "error string, dataset_id bigint"
)


def registration_error() -> F.Column:
    name, ctype, size = F.col("original_filename"), F.col("content_type"), F.col("size_bytes")
    return (
        F.when(name.isNull(), FILENAME_REQUIRED)
        .when(ctype.isNull(), TYPE_REQUIRED)
        .when(size.isNull(), SIZE_REQUIRED)
        .when(F.char_length(name) > N.MAX_NAME_CHARS, FILENAME_TOO_LONG)
        .when(F.char_length(ctype) > 100, TYPE_TOO_LONG)
    )


def record_readability(uploads: DataFrame, area: str, limit: int = N.MAX_UPLOAD_BYTES) -> DataFrame:
    """Check the contents of accepted uploads and keep each result with its catalog entry.

    Uploads that have a result aren't read again.  Returns the results of the given uploads.
    """
    spark, path = uploads.sparkSession, f"{area}/readability"
    known = read_or_empty(spark, path, READABILITY_SCHEMA)
    todo = accepted_uploads(uploads, limit).select("upload_id", "content").join(known.select("upload_id"), "upload_id", "left_anti")
    validate(todo, "upload_id").select("upload_id", N.stored_name("upload_id").alias("stored_filename"), "valid", "error").write.mode("append").parquet(path)
    return spark.read.schema(READABILITY_SCHEMA).parquet(path).join(uploads.select("upload_id"), "upload_id", "left_semi")


def catalog_entries(spark: SparkSession, area: str) -> DataFrame:
    """Entries made in a catalog area with ``valid`` and ``load_error``; both are null before the file was checked."""
    checked = read_or_empty(spark, f"{area}/readability", READABILITY_SCHEMA)
    return read_or_empty(spark, f"{area}/catalog", CATALOG_SCHEMA).join(
        checked.select("stored_filename", "valid", F.col("error").alias("load_error")), "stored_filename", "left"
    )


def register_datasets(requests: DataFrame, base_catalog: DataFrame, area: str) -> DataFrame:
    """Validate registration requests and catalog each valid one without a file."""
    spark = requests.sparkSession
    paths = {t: f"{area}/{t}" for t in ("catalog", "quarantine", "outcomes", "pending")}
    done = ledger.read_near(requests, "request_id", paths["outcomes"], REGISTER_OUTCOME_SCHEMA)
    appended = read_or_empty(spark, paths["catalog"], CATALOG_SCHEMA + ", request_id bigint")
    todo = requests.join(done.select("request_id"), "request_id", "left_anti")
    first_key = todo.agg(F.min("request_id")).collect()[0][0]
    if first_key is not None:
        base_id = _next_id(base_catalog, appended)
        err = registration_error()
        plan = todo.select(
            "request_id", "original_filename", "content_type", "size_bytes",
            err.isNull().alias("accepted"), err.alias("error"),
        ).join(appended.select("request_id", F.col("id").alias("_known_id")), "request_id", "left")
        plan = plan.select(
            "request_id", "original_filename", "content_type", "size_bytes", "accepted", "error",
            F.when(
                F.col("accepted"),
                F.coalesce("_known_id", F.lit(base_id) + (F.col("request_id") - F.lit(first_key)) + 1),
            ).alias("dataset_id"),
        )
        plan.write.mode("overwrite").parquet(paths["pending"])
        pending = spark.read.parquet(paths["pending"])
        pending.where("accepted").join(appended.select("request_id"), "request_id", "left_anti").select(
            F.col("dataset_id").alias("id"), "original_filename", F.lit(None).cast("string").alias("stored_filename"),
            "content_type", "size_bytes", "request_id",
        ).write.mode("append").parquet(paths["catalog"])
        quarantined = read_or_empty(spark, paths["quarantine"], "request_id bigint")
        pending.where(~F.col("accepted")).join(quarantined, "request_id", "left_anti").write.mode("append").parquet(
            paths["quarantine"]
        )
        ledger.append(pending, "request_id", paths["outcomes"])
    outcomes = ledger.read_near(requests, "request_id", paths["outcomes"], REGISTER_OUTCOME_SCHEMA)
    return outcomes.join(requests.select("request_id"), "request_id", "left_semi")
