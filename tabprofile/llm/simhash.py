"""Near-duplicate detection with SimHash fingerprints and pivot distance tables.

Texts with mostly equal word shingles get 64-bit fingerprints that differ in few
bits.  Finding all pairs within two bits takes three steps:

1. Fingerprints that agree on half of their bits are brought together.  Cut into
   four blocks, two fingerprints within two bits of each other agree on at least
   two whole blocks, so six joins on equal keys miss no pair.
2. The Hamming distances of every fingerprint to fixed reference fingerprints
   (pivots) are computed once.  By the triangle inequality a pair within two
   bits has coordinates at most two apart in this table; others are discarded.
3. The exact distance of the remaining pairs decides.

Equal fingerprints are merged first, however many documents share one.  A
bucket with many different fingerprints never forms all its pairs: there, candidates
are fingerprints with a common neighbour one bit away, each compared with the least
one around that neighbour.  That takes 65 rows a fingerprint and finds the same
components; pivot distances and exact distances decide on these pairs too.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabprofile.llm.columns import checkpointed, free_name
from tabprofile.llm.components import connected_components
from tabprofile.llm.scratch import Scratch

SEED = 42
BITS, BLOCKS, MAX_DISTANCE = 64, 4, 2
PIVOTS = 16
# Buckets with more different fingerprints than this are linked through neighbours.
PAIRED = 32


def fingerprint(text: bytes, shingle: int) -> int:
    """SimHash of one text as a signed 64-bit integer; zero for a text without words."""
    words = text.lower().split()  # on bytes, both treat ASCII alone
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle))) if len(words) >= shingle else [words]
    total, ones = 0, np.zeros(BITS, np.int64)
    hashes = [xxhash.xxh64_intdigest(b" ".join(run), SEED) for run in runs]
    for low in range(0, len(hashes), 1 << 16):
        part = np.array(hashes[low : low + (1 << 16)], np.uint64)
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
        total += len(part)
    return int(np.packbits(2 * ones > total, bitorder="little").view(np.int64)[0])


def fingerprints(text: Column, shingle: int = 3) -> Column:
    """Fingerprint column of whole texts; null texts count as texts without words."""

    @F.arrow_udf("long")
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([fingerprint(x.as_py() or b"", shingle) for x in batch], pa.int64())

    return apply(text.cast("binary"))


def _signed(mask: int) -> int:
    return mask - 2**BITS if mask >= 2 ** (BITS - 1) else mask


def _buckets(prints: DataFrame) -> DataFrame:
    """Each fingerprint once for every choice of two blocks, keyed by their bits."""
    width = BITS // BLOCKS
    block = ((1 << width) - 1,)
    keys = []
    for i, chosen in enumerate(combinations(range(BLOCKS), BLOCKS - MAX_DISTANCE)):
        mask = sum(block[0] << width * b for b in chosen)
        keys.append(F.struct(F.lit(i).alias("table"), F.col("print").bitwiseAND(F.lit(_signed(mask))).alias("bits")))
    return prints.select("print", F.explode(F.array(*keys)).alias("key")).select("print", "key.*")


def _pivot_distances(value: Column) -> Column:
    """A fingerprint's row of the pivot table: its distance to each reference."""
    pivots = [_signed(xxhash.xxh64_intdigest(f"pivot {i}", SEED)) for i in range(PIVOTS)]
    return F.array(*[F.bit_count(value.bitwiseXOR(F.lit(p))) for p in pivots])


def links(prints: DataFrame, max_distance: int = 2) -> DataFrame:
    """Links ``(a, b)`` that join all fingerprints at most ``max_distance`` bits apart.

    ``prints`` has one row per different fingerprint.  Pairs in large buckets may
    be linked through others, so components are complete, not the list of pairs.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"max_distance must be between 0 and {MAX_DISTANCE}")
    keyed = _buckets(prints)
    shared = keyed.groupBy("table", "bits").agg(F.count("*").alias("members")).where("members > 1")
    met = keyed.join(shared, ["table", "bits"])

    few = met.where(F.col("members") <= PAIRED).withColumn("far", _pivot_distances(F.col("print")))
    left = few.select("table", "bits", F.col("print").alias("a"), F.col("far").alias("far_a"))
    right = few.select("table", "bits", F.col("print").alias("b"), F.col("far").alias("far_b"))
    apart = F.array_max(F.zip_with("far_a", "far_b", lambda x, y: F.abs(x - y)))
    pairs = (
        left.join(right, ["table", "bits"])
        .where("a < b")
        .where(apart <= max_distance)
        .where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance)
        .select("a", "b")
    )

    # All fingerprints one bit from the same centre are within two bits of each other.
    many = met.where(F.col("members") > PAIRED).select("print").distinct()
    flips = F.array(*[F.lit(_signed(1 << i)) for i in range(BITS)], F.lit(0))
    around = many.select("print", F.explode(flips).alias("flip")).select(
        "print", F.col("print").bitwiseXOR(F.col("flip")).alias("centre")
    )
    if max_distance == 2:
        hubs = around.groupBy("centre").agg(F.min("print").alias("hub"), F.count("*").alias("n")).where("n > 1")
    else:
        hubs = many.select(F.col("print").alias("centre"), F.col("print").alias("hub"))
    near = around.join(hubs, "centre").select(F.col("print").alias("a"), F.col("hub").alias("b"))
    near = near.where(F.array_max(F.zip_with(_pivot_distances(F.col("a")), _pivot_distances(F.col("b")), lambda x, y: F.abs(x - y))) <= max_distance)
    near = near.where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance)
    return pairs.unionByName(near).where("a <> b").distinct()


def grouped(prints: DataFrame, max_distance: int = 2) -> DataFrame:
    """Groups of near-duplicates among documents given as rows of ``key, print``.

    Returns ``print, group, component_id``, one row per different fingerprint:
    ``group`` is the smallest fingerprint reachable over links, ``component_id``
    the smallest ``key`` in the group (null if all its keys are null).  Texts
    without words have fingerprint zero and are linked like any other.
    """
    distinct = checkpointed(prints.groupBy("print").agg(F.min("key").alias("least")))
    roots = connected_components(links(distinct.select("print"), max_distance))
    labelled = distinct.join(roots, distinct["print"] == roots["node"], "left").select(
        "print", "least", F.coalesce("root", "print").alias("group")
    )
    firsts = labelled.groupBy("group").agg(F.min("least").alias("component_id"))
    return labelled.select("print", "group").join(firsts, "group").select("print", "group", "component_id")


def drop_near_duplicates(
    docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep one document of every group: the one with the smallest ``key``.

    Where several rows share that key, or a group has no keys at all, one of
    them stays.  Columns are those of ``docs``.
    """
    scratch = Scratch(docs.sparkSession)
    row, mark = free_name(docs, "row"), free_name(docs, "print")
    # Numbered and fingerprinted once; after that, texts are read only to be kept.
    marked = scratch.write(docs.withColumn(mark, fingerprints(F.col(text), shingle)).withColumn(row, F.monotonically_increasing_id()), "marked")
    narrow = marked.select(F.col(key).alias("key"), F.col(mark).alias("print"), F.col(row).alias("row"))
    groups = grouped(narrow, max_distance).select("print", "group")
    # One row of every fingerprint first, so that no group of copies meets in one task.
    least = lambda: F.min(F.struct(F.col("key").isNull().alias("no_key"), "key", "row")).alias("least")
    firsts = narrow.groupBy("print").agg(least()).select("print", "least.*").join(groups, "print").groupBy("group").agg(least())
    return marked.join(firsts.select(F.col("least.row").alias(row)), row, "left_semi").select(*docs.columns)
