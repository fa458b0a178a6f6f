"""Vectors compressed to a few bytes: the nearest codebook entry of each of their parts.

A vector is cut into equal parts, and each part position has a codebook learned
by k-means: every part goes to its nearest entry, then every entry moves to the
mean of its parts.  Comparing all parts with all entries in every round is the
costly step, and norm-of-sum bounds spare most of it:

* All earlier codebooks are kept.  For every group of entries, a part remembers
  the distance to the nearest one and the round in which it was measured.
* In a later round that group can't have come nearer than by the largest *net*
  displacement of its entries, from their place in the stamped round to their
  place now.  That is the norm of the sum of all moves, never more than the sum
  of their norms, which accumulated drifts would subtract.
* Only groups that could hold an entry as near as the part's own are scanned again.

Components are integers, so distances, means and ties are exact and the same in
every run.  Bounds are rounded to the safe side.  The parts' state stays with
the vectors in a table that every round writes anew; only codebooks travel.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabprofile.llm.columns import free_name
from tabprofile.llm.scratch import Scratch

# Entries that share a bound.
GROUP = 32
# Larger components would leave the range in which squared distances are exact.
LARGEST = 65536.0
# Distances and displacements are rounded by this share, to the safe side.
SLACK = 1e-6


@dataclass(frozen=True)
class Codebooks:
    """``entries[position, entry]`` are integer vectors: components times ``scale``, rounded down."""

    entries: np.ndarray
    scale: int

    def decode(self, code: bytes) -> np.ndarray:
        """The vector that a code stands for."""
        return np.concatenate([book[i] for book, i in zip(self.entries, code)]) / self.scale


def usable(vector: Column) -> Column:
    """Not null, and all components are finite numbers below 65,536 in size."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < LARGEST)), F.lit(False))


def squared_distances(parts: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances of all parts to all entries."""
    largest = max(np.abs(parts).max(initial=0), np.abs(entries).max(initial=0))
    kind = np.float64 if 4.0 * largest**2 * parts.shape[1] < 2**53 else np.int64
    a, b = parts.astype(kind), entries.astype(kind)
    return ((a * a).sum(1)[:, None] - 2 * (a @ b.T) + (b * b).sum(1)).astype(np.int64)


@dataclass
class State:
    """What is known of parts at one position: code, and a bound and its round for every group."""

    code: np.ndarray
    bound: np.ndarray
    stamp: np.ndarray


def displacements(history: list[np.ndarray]) -> np.ndarray:
    """How far a group's entries are now from their place in every earlier round, at most."""
    starts = np.arange(0, len(history[-1]), GROUP)
    moved = [np.sqrt(((history[-1] - old).astype(np.float64) ** 2).sum(1)) for old in history]
    return np.array([np.maximum.reduceat(m, starts) for m in moved]) * (1 + SLACK)


def assign(parts: np.ndarray, history: list[np.ndarray], known: State | None) -> tuple[State, np.ndarray, int]:
    """Give every part its nearest entry, ties to the lower index.

    Returns the new state, the squared distances and how many pairs of part and
    group were scanned.
    """
    books, now = history[-1], len(history) - 1
    groups, rows = -(-len(books) // GROUP), np.arange(len(parts))
    if known is None:
        near = np.zeros((len(parts), groups))
        scan = np.ones((len(parts), groups), bool)
        old, best = np.full(len(parts), -1), np.full(len(parts), np.iinfo(np.int64).max)
    else:
        old = known.code.astype(np.int64)
        best = ((parts - books[old]) ** 2).sum(1)
        near = known.bound - displacements(history)[known.stamp, np.arange(groups)]
        scan = near <= np.sqrt(best)[:, None] * (1 + SLACK)
    before, code = best.copy(), old.copy()
    first, second = np.full((len(parts), groups), np.inf), np.full((len(parts), groups), np.inf)
    for g in range(groups):
        some = np.flatnonzero(scan[:, g])
        if not len(some):
            continue
        far = squared_distances(parts[some], books[g * GROUP : (g + 1) * GROUP])
        at = far.argmin(1)
        least = far[np.arange(len(some)), at]
        first[some, g] = least
        if far.shape[1] > 1:
            second[some, g] = np.partition(far, 1, axis=1)[:, 1]
        index = at + g * GROUP
        nearer = (least < best[some]) | ((least == best[some]) & (index < code[some]))
        code[some[nearer]], best[some[nearer]] = index[nearer], least[nearer]

    # A bound covers all entries of its group but the part's own.
    others = first
    others[rows, code // GROUP] = second[rows, code // GROUP]
    bound = np.where(scan, np.sqrt(others) * (1 - SLACK), near)
    stamp = np.full(bound.shape, now)
    if known is not None:
        bound, stamp = np.where(scan, bound, known.bound), np.where(scan, now, known.stamp)
        left = np.flatnonzero((code != old) & ~scan[rows, old // GROUP])
        group = old[left] // GROUP
        bound[left, group] = np.minimum(near[left, group], np.sqrt(before[left]) * (1 - SLACK))
        stamp[left, group] = now
    return State(code, bound, stamp), best, int(scan.sum())


def _binary(rows: np.ndarray) -> pa.Array:
    """One binary value for every row of a matrix."""
    rows = np.ascontiguousarray(rows)
    width = rows.itemsize * rows.shape[1]
    ends = pa.py_buffer(np.arange(len(rows) + 1, dtype=np.int32) * width)
    return pa.Array.from_buffers(pa.binary(), len(rows), [None, ends, pa.py_buffer(rows)])


def _matrix(values: pa.Array, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(values.to_pylist()), kind).reshape(len(values), -1)


def _quantised(parts: int, scale: int, length: int):
    """Integer components; vectors are filled up with zeros to a length that the parts divide."""
    width = -(-length // parts) * parts

    @F.arrow_udf("binary")
    def quantise(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            whole = np.zeros((len(batch), width), np.int32)
            whole[:, :length] = np.floor(batch.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, length) * scale)
            yield _binary(whole)

    return quantise


def _round(history: list[np.ndarray], place: str):
    """Assign all parts of the vectors in a table's batches and keep their state in column ``place``."""
    positions, entries, _ = history[-1].shape
    groups = -(-entries // GROUP)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            state = batch.column(place)
            vector = _matrix(state.field("vector"), np.int32).astype(np.int64).reshape(batch.num_rows, positions, -1)
            known = None
            if len(history) > 1:
                code = _matrix(state.field("code"), np.uint8)
                bound = _matrix(state.field("bound"), np.float32).reshape(-1, positions, groups)
                stamp = _matrix(state.field("stamp"), np.uint8).reshape(-1, positions, groups)
            new, error = [], np.zeros(batch.num_rows, np.int64)
            for p in range(positions):
                if len(history) > 1:
                    known = State(code[:, p], bound[:, p], stamp[:, p])
                found, far, _ = assign(vector[:, p], [books[p] for books in history], known)
                new.append(found)
                error += far
            flat = lambda field, kind: _binary(np.stack([getattr(s, field) for s in new], 1).astype(kind).reshape(batch.num_rows, -1))
            # One step down keeps bounds safe when they lose digits.
            bounds = np.stack([s.bound for s in new], 1)
            low = np.nextafter(bounds.astype(np.float32), np.float32(-np.inf)).reshape(batch.num_rows, -1)
            values = [state.field("vector"), flat("code", np.uint8), _binary(low), flat("stamp", np.uint8), pa.array(error)]
            column = pa.StructArray.from_arrays(values, ["vector", "code", "bound", "stamp", "error"])
            yield batch.set_column(batch.schema.get_field_index(place), place, column)

    return apply


def _totals(positions: int, entries: int):
    """Count and add up the parts that each entry has, once per task."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, total = np.zeros((positions, entries), np.int64), None
        for batch in batches:
            vector = _matrix(batch["vector"], np.int32).reshape(batch.num_rows, positions, -1)
            code = _matrix(batch["code"], np.uint8)
            if total is None:
                total = np.zeros((positions, entries, vector.shape[2]), np.int64)
            for p in range(positions):
                count[p] += np.bincount(code[:, p], minlength=entries)
                np.add.at(total[p], code[:, p], vector[:, p])
        if total is not None:
            p, e = np.nonzero(count)
            columns = [pa.array(p, pa.int32()), pa.array(e, pa.int32()), pa.array(count[p, e]), pa.array(list(total[p, e]), pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["position", "entry", "count", "total"])

    return apply


def _moved(state: DataFrame, books: np.ndarray) -> np.ndarray:
    """Every entry at the mean of its parts, rounded down; entries without parts stay."""
    positions, entries, width = books.shape
    partial = state.mapInArrow(_totals(positions, entries), "position int, entry int, count long, total array<long>")
    sums = partial.groupBy("position", "entry").agg(F.sum("count"), *[F.sum(F.col("total")[i]) for i in range(width)])
    new = books.copy()
    for position, entry, count, *total in sums.collect():
        new[position, entry] = np.array(total, np.int64) // count
    return new


def compress(
    table: DataFrame, id: str = "vec_id", vector: str = "embedding", parts: int = 4, entries: int = 256, rounds: int = 4, scale: int = 1024
) -> tuple[DataFrame, Codebooks | None, str]:
    """Learn codebooks from all vectors and encode each of them.

    Returns the usable rows of ``table``, the codebooks and the name of the new
    struct column ``code, error``: one byte for each part, and the squared distance
    (in quantised components) to the vector that the code stands for.

    Every codebook starts from the vectors with the smallest ids (null ids last,
    ties by their components) and has fewer entries if there are fewer vectors.
    Left out are null vectors, those with null, non-finite or very large
    components (65,536 and more), and those not as long as the first vector.
    Repeated rows count and are encoded one by one.  Without a usable vector there
    are no codebooks and no rows.
    """
    if not 1 <= entries <= 256 or not 1 <= rounds <= 255:
        raise ValueError("a code has one byte for each part: 1 to 256 entries, 1 to 255 rounds")
    place = free_name(table, "quantised")
    kept = table.where(usable(F.col(vector)))
    order = [F.col(id).isNull(), F.col(id), F.col(vector)]
    first = kept.where(F.size(vector) > 0).orderBy(*order).select(F.size(vector)).first()
    if first is None:
        none = F.struct(F.lit(None).cast("binary").alias("code"), F.lit(None).cast("long").alias("error"))
        return table.limit(0).withColumn(place, none), None, place
    kept = kept.where(F.size(vector) == first[0])
    quantise = _quantised(parts, scale, first[0])
    seeds = kept.orderBy(*order).limit(entries).select(quantise(F.col(vector))).collect()
    books = np.array([np.frombuffer(s[0], np.int32) for s in seeds], np.int64).reshape(len(seeds), parts, -1).transpose(1, 0, 2)

    scratch = Scratch(table.sparkSession)
    fields = "vector binary, code binary, bound binary, stamp binary, error long"
    start = F.struct(quantise(F.col(vector)).alias("vector"), *[F.lit(None).cast(t).alias(n) for n, t in (f.split() for f in fields.split(", ")[1:])])
    state = kept.withColumn(place, start)
    history: list[np.ndarray] = []
    for turn in range(rounds + 1):
        history.append(books)
        state = scratch.write(state.mapInArrow(_round(history, place), state.schema), f"round-{turn}")
        if turn:
            scratch.drop(f"round-{turn - 1}")
        if turn < rounds:
            books = _moved(state.select(f"{place}.vector", f"{place}.code"), books)
    return state.withColumn(place, F.struct(f"{place}.code", f"{place}.error")), Codebooks(books, scale), place
