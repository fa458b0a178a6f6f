"""Ledgers of processed inputs, kept in one folder for each range of keys.

A job that skips inputs it has already processed looks them up in its ledger.
Keys mostly grow with time, so a batch covers few ranges and reads only those
folders, however long the history is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

KEYS_PER_PART = 1_000_000


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The table at ``path``, or an empty one if nothing was ever written there.

    Any other reason why it can't be read is an error: taking a ledger for empty
    would process its inputs again.
    """
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def _part(key: Column) -> Column:
    return F.floor(key / KEYS_PER_PART).cast("bigint")


def append(entries: DataFrame, key: str, path: str) -> None:
    """Add entries, each to the folder of its key's range."""
    entries.withColumn("part", _part(F.col(key))).write.partitionBy("part").mode("append").parquet(path)


def read_all(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Every entry; none if the ledger doesn't exist yet."""
    return read_or_empty(spark, path, f"{schema}, part bigint").drop("part")


def read_near(batch: DataFrame, key: str, path: str, schema: str) -> DataFrame:
    """The entries in the key ranges between the batch's smallest and largest key."""
    low, high = batch.agg(_part(F.min(key)), _part(F.max(key))).first()
    entries = read_or_empty(batch.sparkSession, path, f"{schema}, part bigint")
    near = F.lit(False) if low is None else F.col("part").between(low, high)
    return entries.where(near).drop("part")
