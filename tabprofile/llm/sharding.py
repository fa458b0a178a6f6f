"""Deal records into shards of near equal size by sampled splitters.

Records are ordered by a hash of their text, so that equal texts lie next to each
other.  A size-weighted sample of these keys gives quantile boundaries that cut
the order into ranges of about the same number of bytes.  Records of very frequent
texts are ordered by a hash of their own instead, which spreads them over all ranges;
all others stay with their equals.  A range that turns out overfull, in bytes or in
records, is subdivided.
Ranges are sorted independently; running totals over the small table of ranges
then place every record exactly in the whole order, which is cut into shards.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabprofile.llm.columns import checkpointed, unit_hash

# A range has at most 1/32 of a shard's bytes and about five million records.
RANGES_PER_SHARD = 32
ROWS_PER_RANGE = 5_000_000
SAMPLES_PER_RANGE = 64
# Equal texts stay in one shard if together they take at most this share of it.
WHOLE_GROUP = 0.01


def _range_of(splitters: list[int]):
    bounds = np.array(splitters, np.int64)

    @F.arrow_udf("int")
    def number(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for keys in batches:
            yield pa.array(np.searchsorted(bounds, keys.to_numpy(zero_copy_only=False), side="right").astype(np.int32))

    return number


def splitters(records: DataFrame, ranges: int, total: int) -> list[int]:
    """Quantile boundaries of ``key`` weighted by ``size``, which adds up to ``total``, from a sample.

    A record is drawn with a chance in proportion to its size, about
    ``SAMPLES_PER_RANGE`` records for each range.
    """
    wanted = ranges * SAMPLES_PER_RANGE
    drawn = records.where(unit_hash(F.col("key"), F.col("tie"), F.lit("sample")) * F.lit(float(total)) < F.col("size") * F.lit(float(wanted)))
    keys = np.sort(np.array([r["key"] for r in drawn.select("key").collect()], np.int64))
    if not len(keys):
        return []
    at = np.arange(1, ranges) * len(keys) // ranges
    return [int(k) for k in np.unique(keys[at])]


def shard(docs: DataFrame, shards: int, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Place every row: ``id, size, text_crc32, shard, slot``.

    A row's size is its text's UTF-8 length (0 for null) plus 1.  Shards differ
    in bytes by little more than one record or one small group of equal texts;
    frequent texts are divided among shards.  ``slot`` numbers a shard's rows
    from 0 without gaps.  Repeated rows are placed one by one, an empty table
    gives no rows, and with fewer rows than shards some shards stay empty.
    """
    if shards < 1:
        raise ValueError("shards must be positive")
    raw: Column = F.coalesce(F.col(text).cast("binary"), F.lit(b""))
    records = checkpointed(
        docs.select(
            F.col(id).alias("id"),
            (F.octet_length(raw) + F.lit(1)).cast("long").alias("size"),
            F.crc32(raw).alias("text_crc32"),
            F.xxhash64(raw, F.col(text).isNull()).alias("key"),
        ).withColumn("tie", F.xxhash64("id", F.lit("tie")))
    )
    rows, total = records.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(1))).first()
    ranges = max(shards * RANGES_PER_SHARD, rows // ROWS_PER_RANGE)
    # That frequent are at most 1 / WHOLE_GROUP texts a shard and one a range.
    groups = records.groupBy("key").agg(F.sum("size").alias("bytes"), F.count("*").alias("n"))
    frequent = groups.where((F.col("bytes") > WHOLE_GROUP * total / shards) | (F.col("n") > max(rows / ranges, 1))).select("key", F.lit(True).alias("frequent"))
    spread = records.join(F.broadcast(frequent), "key", "left").withColumn("key", F.when(F.col("frequent"), F.col("tie")).otherwise(F.col("key"))).drop("frequent")
    keyed = checkpointed(spread)
    cut = splitters(keyed, ranges, total)
    ranged = keyed.withColumn("range", _range_of(cut)("key") if cut else F.lit(0))

    filled = ranged.groupBy("range").agg(F.greatest(F.sum("size") / F.lit(total), F.count("*") / F.lit(rows)).alias("share"))
    overfull = filled.select("range", F.ceil(F.col("share") * ranges).cast("int").alias("parts")).where("parts > 2")
    divided = ranged.join(F.broadcast(overfull), "range", "left").withColumn(
        "part", F.floor(unit_hash(F.col("key"), F.lit("part")) * F.coalesce("parts", F.lit(1))).cast("int")
    )

    within = Window.partitionBy("range", "part").orderBy("key", "tie", "size")
    placed = checkpointed(
        divided.withColumn("row", F.row_number().over(within) - 1).withColumn(
            "start", F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
        )
    )
    # One row per range part: their number depends on the shards, not on the records.
    offsets = placed.groupBy("range", "part").agg(F.count("*").alias("n"), F.sum("size").alias("bytes")).orderBy("range", "part").collect()
    rows_before, bytes_before, table = 0, 0, []
    for r in offsets:
        table.append((r["range"], r["part"], rows_before, bytes_before))
        rows_before, bytes_before = rows_before + r["n"], bytes_before + r["bytes"]
    spark = docs.sparkSession
    before = spark.createDataFrame(table, "range int, part int, rows_before long, bytes_before long")
    ordered = placed.join(F.broadcast(before), ["range", "part"]).select(
        "id", "size", "text_crc32", "key", "range", "part",
        (F.col("rows_before") + F.col("row")).alias("row"),
        (F.col("bytes_before") + F.col("start")).alias("start"),
    )

    # A group of equal texts goes where its first record goes.
    first = F.min("start").over(Window.partitionBy("range", "part", "key"))
    dealt = checkpointed(
        ordered.withColumn("first", first).select(
            "id", "size", "text_crc32", "row", F.least(F.floor(F.col("first") * shards / F.lit(total)), F.lit(shards - 1)).cast("int").alias("shard")
        )
    )
    firsts = dealt.groupBy("shard").agg(F.min("row").alias("first_row"))
    return dealt.join(F.broadcast(firsts), "shard").select(
        F.col("id").alias(id), "size", "text_crc32", "shard", (F.col("row") - F.col("first_row")).alias("slot")
    )


def write_shards(docs: DataFrame, placed: DataFrame, folder: str, id: str = "doc_id") -> None:
    """Write ``docs`` as one folder per shard, each in slot order; ``id`` must be unique."""
    where = placed.select(id, "shard", "slot")
    docs.join(where, id).repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(folder)
