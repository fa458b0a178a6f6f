"""Intermediate tables of one run, written to the shared folder and removed when outdated."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tabprofile.session import shared_folder


class Scratch:
    """A new folder of this run's own; tables in it can be read by every executor.

    Going on from a written table cuts the lineage: a lost executor costs the
    tasks it was running, not the steps before.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.folder = f"{shared_folder(spark)}/tabprofile/scratch/{uuid.uuid4().hex}"

    def write(self, table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{self.folder}/{name}")
        return self.spark.read.schema(table.schema).parquet(f"{self.folder}/{name}")

    def drop(self, name: str) -> None:
        """Remove a table that :meth:`write` made and nothing reads any more."""
        jvm = self.spark._jvm
        path = jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{name}")
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
