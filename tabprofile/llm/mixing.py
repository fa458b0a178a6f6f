"""Mix sources to target weights by temperature.

A source's weight is its share of all tokens raised to an exponent between 0
(all sources equal) and 1 (as they are), normalised.  The exponent is found by
bisection so that no source is repeated more often than a limit, or so that the
mixture reaches a target entropy.  The budget lets the most generously
represented source appear exactly once, so no document is lost; the others are
read in several passes, the last of them partial.

The mixture is laid out in blocks.  Every pass permutes a source's documents by
a hash, and every block takes an equal stretch of each source's passes, so each
block, like the whole, has the target weights.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabprofile.llm.columns import free_name, unit_hash

# A pass is cut after a whole number of these parts, so weights are met within half a part.
PARTS = 1024


@dataclass(frozen=True)
class Mixture:
    """Weights and passes by source; ``exponent`` is what shares were raised to."""

    exponent: float
    weights: dict[str, float]
    passes: dict[str, float]


def token_count(text: Column) -> Column:
    """Number of words separated by white space; 0 for null."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")


def weigh(tokens: dict[str, int], most_repeats: float | None = None, entropy: float | None = None) -> Mixture:
    """Find the exponent for a limit on repeats or a target entropy in bits.

    Exactly one of the two is given.  A target that no exponent from 0 to 1
    reaches gives the nearer end.  Sources without tokens get no weight and are
    passed once.
    """
    if (most_repeats is None) == (entropy is None):
        raise ValueError("give either most_repeats or entropy")
    total = sum(tokens.values())
    shares = {s: n / total for s, n in tokens.items() if n > 0}
    if not shares:
        return Mixture(1.0, {}, {s: 1.0 for s in tokens})

    def weights(exponent: float) -> dict[str, float]:
        raw = {s: p**exponent for s, p in shares.items()}
        return {s: w / sum(raw.values()) for s, w in raw.items()}

    def passes(w: dict[str, float]) -> dict[str, float]:
        least = min(w[s] / shares[s] for s in shares)
        return {s: w[s] / shares[s] / least for s in shares}

    def too_flat(exponent: float) -> bool:
        w = weights(exponent)
        if entropy is not None:
            return -sum(x * math.log2(x) for x in w.values()) > entropy
        return max(passes(w).values()) > most_repeats

    low, high = 0.0, 1.0
    if not too_flat(low):
        high = low
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if too_flat(middle) else (low, middle)
    found = weights(high)
    return Mixture(high, found, {s: 1.0 for s in tokens} | passes(found))


def mix(
    docs: DataFrame,
    source: str = "source",
    key: str = "doc_id",
    text: str = "text",
    most_repeats: float | None = 2.0,
    entropy: float | None = None,
    blocks: int = 64,
    seed: int = 0,
) -> tuple[DataFrame, DataFrame, str]:
    """The mixture as rows of ``docs``, repeated as often as they are read.

    Returns the rows, the table of sources (``source, tokens, weight, passes``) and
    the name of the new struct column ``pass, block, place, tokens`` that orders the
    rows: blocks follow each other, and rows in a block are ordered by ``place``.
    The weights are targets for whole sources; a source with few documents meets
    them as closely as whole documents allow.  Null sources form one source with
    the empty name.  Repeated rows count and are drawn as documents of their own.
    """
    name, count, spot = (free_name(docs, n) for n in ("source_name", "token_count", "draw"))
    counted = docs.withColumn(name, F.coalesce(F.col(source).cast("string"), F.lit(""))).withColumn(count, token_count(F.col(text)))
    totals = {r[0]: r[1] for r in counted.groupBy(name).agg(F.sum(count)).collect()}
    mixture = weigh(totals, most_repeats, entropy)
    spark = docs.sparkSession
    sources = spark.createDataFrame(
        [(s, n, mixture.weights.get(s, 0.0), mixture.passes[s]) for s, n in totals.items()],
        "source string, tokens long, weight double, passes double",
    )
    if not totals:
        return docs.withColumn(spot, _draw(F.lit(0), F.lit(0), F.lit(0.0), F.lit(0))), sources, spot

    # How far the last, partial pass of each source goes, in parts of that pass.
    place = lambda turn: unit_hash(F.lit(seed), turn, F.col(name), F.col(key))
    last = F.create_map(*[F.lit(x) for s, p in mixture.passes.items() for x in (s, math.ceil(p - 1e-9) - 1)])
    partial = {s: (p - (math.ceil(p - 1e-9) - 1)) * totals[s] for s, p in mixture.passes.items()}
    held = (
        counted.groupBy(name, F.floor(place(last[F.col(name)]) * PARTS).alias("part")).agg(F.sum(count).alias("tokens")).collect()
    )
    by_source: dict[str, dict[int, int]] = {}
    for r in held:
        by_source.setdefault(r[0], {})[r["part"]] = r["tokens"]
    length = {}
    for s, budget in partial.items():
        full, best = 0, (budget, 0)
        for part in sorted(by_source[s]):
            full += by_source[s][part]
            best = min(best, (abs(budget - full), part + 1))
        length[s] = 1.0 if mixture.passes[s] - int(mixture.passes[s]) < 1e-9 else best[1] / PARTS
    ends = F.create_map(*[F.lit(x) for s in totals for x in (s, float(math.ceil(mixture.passes[s] - 1e-9) - 1 + length[s]))])

    turn = free_name(docs, "turn")
    read = counted.withColumn(turn, F.explode(F.sequence(F.lit(0), last[F.col(name)])))
    along = F.col(turn) + place(F.col(turn))
    block = F.least(F.floor(along / ends[F.col(name)] * blocks), F.lit(blocks - 1))
    mixed = read.where(along < ends[F.col(name)]).withColumn(
        spot, _draw(F.col(turn), block, unit_hash(F.lit(seed), F.lit("place"), F.col(turn), F.col(name), F.col(key)), F.col(count))
    )
    return mixed.drop(name, count, turn), sources, spot


def deal(mixture: DataFrame, source: str = "source", key: str = "doc_id", text: str = "text", blocks: int = 64, seed: int = 0) -> tuple[DataFrame, str]:
    """Deal the rows of a finished mixture into blocks that all have its proportions.

    Tables don't keep the order of their rows; this gives a stored mixture one
    again.  Returns its rows and the name of the new struct column ``pass, block,
    place``: equal documents are told apart by ``pass``, counted from 0.
    """
    spot, turn = free_name(mixture, "draw"), free_name(mixture, "turn")
    same = Window.partitionBy(F.col(key), F.xxhash64(text)).orderBy(F.lit(0))
    read = mixture.withColumn(turn, F.row_number().over(same) - 1)
    own = [F.lit(seed), F.coalesce(F.col(source).cast("string"), F.lit("")), F.col(key), F.col(turn)]
    block = F.floor(unit_hash(F.lit("block"), *own) * blocks).cast("int")
    order = F.struct(F.col(turn).alias("pass"), block.alias("block"), unit_hash(F.lit("place"), *own).alias("place"))
    return read.withColumn(spot, order).drop(turn), spot


def _draw(turn: Column, block: Column, place: Column, tokens: Column) -> Column:
    return F.struct(
        turn.cast("int").alias("pass"), block.cast("int").alias("block"), place.alias("place"), tokens.cast("long").alias("tokens")
    )
