"""Approximate nearest neighbours by inner product on a graph built with NN-descent.

A neighbour of a neighbour is likely a neighbour.  Starting from rough guesses,
every vector repeatedly introduces its neighbours to each other; each keeps the
nearest it has met, until hardly anyone meets somebody nearer.  Queries then walk
the finished graph greedily: they look at the neighbours of the nearest vectors
found so far until that brings nothing nearer.

Equal vectors are one node of the graph, however many rows share them.  While
building and walking the graph, vectors travel as one byte a component; the
nearest found are then compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabprofile.llm.columns import checkpointed

DEGREE = 40
# Neighbourhoods joined in one call, and vectors compared in one guess: both bound memory.
TOGETHER, WINDOW = 256, 1024
# Ways to guess who is near, and the links that each gives a vector.
GUESSES, GUESSED, MOST_ROUNDS = 8, 16, 8
# Building stops when a round renews less than this share of all links.
SETTLED = 0.02
# Nodes every query compares itself with first, the nearest of them from which it
# starts, and the nearest nodes it keeps in mind.
ENTRIES, STARTS, BEAM = 512, 8, 96


@dataclass(frozen=True)
class Index:
    """``nodes`` (node, vector, code, ids) and ``links`` (node, others) of a neighbour graph."""

    nodes: DataFrame
    links: DataFrame
    id: str
    vector: str


def _usable(vector: Column) -> Column:
    """Not null, not zero, and without null or non-finite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def _coded(vector: Column) -> Column:
    """A vector as bytes: its largest component's size, then every component in 127ths of that."""

    @F.arrow_udf("binary")
    def code(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            if not len(batch):
                yield pa.array([], pa.binary())
                continue
            values = _matrix(batch)
            size = np.abs(values).max(1, keepdims=True).astype(np.float32)
            parts = np.rint(values / size * 127).astype(np.int8)
            yield pa.array([row.tobytes() for row in np.hstack([size.view(np.int8), parts])], pa.binary())

    return code(vector)


def _decoded(codes: pa.Array | pa.ChunkedArray) -> np.ndarray:
    data = np.frombuffer(b"".join(codes.to_pylist()), np.int8).reshape(len(codes), -1)
    size = np.ascontiguousarray(data[:, :4]).view(np.float32)
    return data[:, 4:] * (size / np.float32(127))


def _nearest(links: DataFrame, by: str, keep: int) -> DataFrame:
    """The ``keep`` best-scored rows of every ``by``; sorted out before the shuffle too."""
    best = Window.partitionBy(by).orderBy(F.desc("score"), "other")
    return links.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= keep).drop("rank")


def _entries(nodes: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """A fixed, bounded draw of nodes and their vectors."""
    drawn = nodes.orderBy(F.xxhash64("node", F.lit("entry"))).limit(ENTRIES).select("node", "vector").collect()
    length = len(drawn[0]["vector"]) if drawn else 0
    return np.array([r["node"] for r in drawn], np.int64), np.array([r["vector"] for r in drawn], np.float64).reshape(len(drawn), length)


def _places(code: Column, sample: np.ndarray, count: int) -> Column:
    """For every guess a number that is close for vectors on the same sides of random planes.

    The planes halve the sample; there are enough of them to leave about
    ``WINDOW`` vectors on the same sides of all.
    """
    planes = max(count // WINDOW, 1).bit_length()
    normals = np.random.default_rng(0).standard_normal((sample.shape[1], GUESSES * planes)).astype(np.float32)
    middle = np.median(sample @ normals, axis=0).astype(np.float32)

    @F.arrow_udf("array<double>")
    def place(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            if not len(batch):
                yield pa.array([], pa.list_(pa.float64()))
                continue
            along = (_decoded(batch) @ normals - middle).reshape(len(batch), GUESSES, planes)
            side = (along[:, :, 1:] > 0) @ (2.0 ** np.arange(planes - 1))
            yield pa.array(list(side + 0.5 + np.arctan(along[:, :, 0]) / np.pi), pa.list_(pa.float64()))

    return place(code)


def _guess(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Link the nearest of the vectors that lie next to each other."""
    for batch in batches:
        for low in range(0, batch.num_rows, WINDOW):
            part = batch.slice(low, WINDOW)
            ids, own = part["node"].to_numpy(), _decoded(part["code"])
            scores = own @ own.T
            np.fill_diagonal(scores, -np.inf)
            keep = min(GUESSED, len(ids) - 1)
            near = np.argpartition(-scores, keep, axis=1)[:, :keep]
            rows = np.repeat(np.arange(len(ids)), keep)
            yield _links(ids[rows], ids[near.ravel()], scores[rows, near.ravel()])


def _links(node: np.ndarray, other: np.ndarray, score: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(node, pa.int64()), pa.array(other, pa.int64()), pa.array(score, pa.float32())], ["node", "other", "score"])


def _introduce(members: pa.Table) -> pa.Table:
    """Score the members of each neighbourhood with each other; keep what improves on their worst link.

    Two members who were both there in the last round have met already.
    """
    order = np.argsort(members["centre"].to_numpy(), kind="stable")
    centre, node, worst, new = (members[c].to_numpy()[order] for c in ("centre", "other", "worst", "new"))
    vectors = _decoded(members["code"])[order]
    names, number = np.unique(node, return_inverse=True)
    edges = np.flatnonzero(np.diff(centre, prepend=centre[0] - 1, append=centre[-1] + 1))
    pairs, found = [], []
    for low, high in zip(edges, edges[1:]):
        own, fresh = vectors[low:high], new[low:high]
        scores = own @ own.T
        np.fill_diagonal(scores, -np.inf)
        a, b = np.nonzero((scores > worst[low:high, None]) & (fresh[:, None] | fresh))
        pairs.append(number[low + a] * len(names) + number[low + b])
        found.append(scores[a, b])
    pair, once = np.unique(np.concatenate(pairs), return_index=True)
    return pa.Table.from_batches([_links(names[pair // len(names)], names[pair % len(names)], np.concatenate(found)[once])])


def build(table: DataFrame, id: str = "vec_id", vector: str = "embedding") -> Index:
    """Build the neighbour graph over all usable vectors.

    Vectors that are null, zero, or hold null or non-finite components take no
    part, nor do vectors of another length than most have.  Repeated rows count once.
    """
    usable = table.select(F.col(id).alias("id"), F.col(vector).cast("array<float>").alias("vector")).where(_usable(F.col("vector")))
    lengths = usable.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    length = lengths["n"] if lengths else 0
    first = Window.partitionBy("vector").orderBy("id")
    # A search returns no more than DEGREE + 1 ids of equal vectors, the smallest.
    firsts = (
        usable.where(F.size("vector") == length).distinct()
        .withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= DEGREE + 1)
    )
    merged = firsts.groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids"))
    nodes = checkpointed(merged.select(F.xxhash64("vector").alias("node"), "vector", _coded(F.col("vector")).alias("code"), "ids"))
    count = nodes.count()
    if not count:
        return Index(nodes, nodes.select("node", F.array("node").alias("others")), id, vector)

    placed = checkpointed(nodes.select("node", "code", _places(F.col("code"), _entries(nodes)[1], count).alias("places")))
    guesses = []
    for i in range(GUESSES):
        along = placed.select("node", "code", F.col("places")[i].alias("along"))
        in_order = along.repartitionByRange("along").sortWithinPartitions("along").select("node", "code")
        guesses.append(in_order.mapInArrow(_guess, "node long, other long, score float"))
    links = checkpointed(_nearest(reduce(DataFrame.unionByName, guesses).dropDuplicates(["node", "other"]), "node", DEGREE).withColumn("new", F.lit(True)))

    codes, groups = nodes.select("node", "code"), count // TOGETHER + 1
    for _ in range(MOST_ROUNDS):
        worst = links.groupBy("node").agg(F.when(F.count("*") >= DEGREE, F.min("score")).otherwise(float("-inf")).cast("float").alias("worst"))
        known = codes.join(worst, "node", "left").select(F.col("node").alias("other"), "code", F.coalesce("worst", F.lit(float("-inf")).cast("float")).alias("worst"))
        met = _both_ways(links).select(F.col("node").alias("centre"), "other", "new").join(known, "other")
        found = met.groupBy(F.pmod(F.xxhash64("centre"), F.lit(groups)).alias("group")).applyInArrow(_introduce, "node long, other long, score float")
        # A link that was there before is not new, however often it is found again.
        both = links.withColumn("new", F.lit(False)).unionByName(found.withColumn("new", F.lit(True)))
        once = both.groupBy("node", "other").agg(F.max("score").alias("score"), F.min("new").alias("new"))
        links = checkpointed(_nearest(once, "node", DEGREE))
        if links.where("new").count() <= SETTLED * count * DEGREE:
            break
    return Index(nodes, checkpointed(_both_ways(links).groupBy("node").agg(F.collect_list("other").alias("others"))), id, vector)


def _both_ways(links: DataFrame) -> DataFrame:
    """Links and the best of those that lead back; a popular node keeps its nearest."""
    back = links.select(F.col("other").alias("node"), F.col("node").alias("other"), "score", "new")
    return links.unionByName(_nearest(back, "node", DEGREE)).groupBy("node", "other").agg(F.max("new").alias("new"))


def _inner(a: Column, b: Column) -> Column:
    """Inner product in double precision."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double")), F.lit(0.0), lambda total, x: total + x)


def _roughly(a: Column, b: Column) -> Column:
    """Inner product of coded vectors."""

    @F.arrow_udf("float")
    def product(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for x, y in batches:
            yield pa.array(np.einsum("ij,ij->i", _decoded(x), _decoded(y)) if len(x) else [], pa.float32())

    return product(a, b)


def _entry_scores(node: np.ndarray, entries: np.ndarray):
    """The nearest entry nodes of each query."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            scores = _matrix(batch["vector"]).astype(np.float64) @ entries.T
            near = np.argsort(-scores, axis=1)[:, :STARTS]
            rows = np.repeat(np.arange(batch.num_rows), near.shape[1])
            yield pa.RecordBatch.from_arrays([pa.array(batch["query"].to_numpy()[rows]), pa.array(node[near.ravel()])], ["query", "other"])

    return score


def search(index: Index, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` nearest rows of every query: ``query_id, rank, <id>, score``.

    ``queries`` has the columns of the indexed table; a row with the query's own
    id is no candidate.  Ranks start at 1, ties go to the smaller id, and queries
    with fewer candidates get them all.  Unusable query vectors get no rows.
    """
    if k > DEGREE:
        raise ValueError(f"k must be at most {DEGREE}")
    nodes = index.nodes
    entry, entries = _entries(nodes)
    asked = queries.select(F.col(index.id).alias("query"), F.col(index.vector).cast("array<float>").alias("vector")).where(_usable(F.col("vector")))
    asked = asked.where(F.size("vector") == entries.shape[1] if len(entry) else F.lit(False)).dropDuplicates(["query"])
    asked = checkpointed(asked.withColumn("asked", _coded(F.col("vector"))))
    codes, wanted = nodes.select(F.col("node").alias("other"), "code"), asked.select("query", "asked")

    def scored(pairs: DataFrame) -> DataFrame:
        met = pairs.join(codes, "other").join(wanted, "query")
        return met.select("query", "other", _roughly(F.col("asked"), F.col("code")).alias("score"), F.lit(True).alias("open"))

    # A query that is indexed itself also starts from its own node.
    own = asked.select("query", F.xxhash64("vector").alias("other"))
    starts = asked.select("query", "vector").mapInArrow(_entry_scores(entry, entries), "query long, other long")
    beam = checkpointed(scored(starts.unionByName(own).distinct()))
    while beam.where("open").limit(1).count():
        seen = beam.where("open").select("query", F.col("other").alias("node")).join(index.links, "node").select("query", F.explode("others").alias("other")).distinct()
        fresh = scored(seen.join(beam.select("query", "other"), ["query", "other"], "left_anti"))
        beam = checkpointed(_nearest(beam.withColumn("open", F.lit(False)).unionByName(fresh), "query", BEAM))

    there = nodes.select(F.col("node").alias("other"), F.col("vector").alias("there"), "ids")
    exact = beam.select("query", "other").join(there, "other").join(asked.select("query", "vector"), "query")
    rows = exact.select("query", _inner(F.col("vector"), F.col("there")).alias("score"), F.explode("ids").alias("other"))
    order = Window.partitionBy("query").orderBy(F.desc("score"), "other")
    ranked = rows.where(F.col("other") != F.col("query")).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select(F.col("query").alias("query_id"), "rank", F.col("other").alias(index.id), "score")
