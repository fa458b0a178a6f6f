"""Jobs that change the catalog, run over the given tables.

The catalog area of each job lives under the shared work folder (see
``tabprofile.session.job_folder``), keyed by the input folder, so reruns find
their earlier ledgers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabprofile.plans import ingest
from tabprofile.session import job_folder
from tabprofile.sources.tables import read_table


def ingest_uploads(spark: SparkSession, root: str) -> DataFrame:
    """Admit all uploads, store accepted bytes and catalog them."""
    area = job_folder(spark, "ingest_uploads", root)
    return ingest.ingest_uploads(
        read_table(spark, root, "uploads"),
        read_table(spark, root, "dataset_catalog"),
        read_table(spark, root, "stored_files"),
        area,
    )


def register_datasets(spark: SparkSession, root: str) -> DataFrame:
    """Register an entry without a file for every valid registration request."""
    area = job_folder(spark, "register_datasets", root)
    return ingest.register_datasets(
        read_table(spark, root, "register_requests"), read_table(spark, root, "dataset_catalog"), area
    )


def upload_csv_validation(spark: SparkSession, root: str) -> DataFrame:
    """Readability of every accepted upload, recorded with its catalog entry.

    Uploads that aren't in the catalog yet are ingested first.
    """
    ingest_uploads(spark, root)
    checked = ingest.record_readability(read_table(spark, root, "uploads"), job_folder(spark, "ingest_uploads", root))
    return checked.select("upload_id", "valid", "error")
