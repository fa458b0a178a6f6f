"""Runs of repeated words: stretches of a text that say the same thing over and over.

A run is a stretch with a period ``q`` (words ``q`` apart are identical) that is at
least two periods long and that no neighbouring word extends.  All runs of a text
are found in one pass over its suffix automaton:

* Every state stands for phrases that end at the same words; suffix links make a
  tree in which the path from a prefix to the root holds everything that ends there.
* Words are appended one by one.  Each access to the new prefix recolours its path
  with the new word's number, so a colour says where the phrases of a path segment
  ended last.  A link-cut tree keeps every segment of one colour in a splay tree,
  which keeps the cost logarithmic on average, even for one word repeated forever.
* A segment that is recoloured from word ``e`` to word ``i`` tells that its longest
  phrase, ``n`` words, ended at both.  If ``i - e <= n`` the two overlap or touch: a
  square of period ``i - e``.  It starts ``n`` words before the end of the earlier
  phrase, and squares with the same start and period at later words extend it to
  the whole run.

Most words of ordinary texts can't be in a run.  A run of 12 words or more has a
phrase of 6 words at least twice, and such phrases cover all of it.  Stretches that
repeated phrases don't cover are therefore passed over, which loses no run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabprofile.llm.columns import free_name

SHORTEST = 12
RESULT = "struct<runs:array<struct<start:long,length:long,period:long>>,collapsed:string>"


def suffix_tree(words: list[int]) -> tuple[list[int], list[int], list[int]]:
    """Suffix links, longest phrase of every state of the automaton, and the state of every prefix.

    State 0 is the root, the empty phrase.
    """
    link, length, follow, prefixes = [-1], [0], [{}], []
    last = 0
    for word in words:
        new = len(link)
        link.append(0)
        length.append(length[last] + 1)
        follow.append({})
        at = last
        while at >= 0 and word not in follow[at]:
            follow[at][word] = new
            at = link[at]
        if at >= 0:
            state = follow[at][word]
            if length[state] > length[at] + 1:
                copy = len(link)
                link.append(link[state])
                length.append(length[at] + 1)
                follow.append(dict(follow[state]))
                while at >= 0 and follow[at].get(word) == state:
                    follow[at][word] = copy
                    at = link[at]
                link[state] = state = copy
            link[new] = state
        prefixes.append(new)
        last = new
    return link, length, prefixes


def squares(words: list[int]) -> dict[tuple[int, int], int]:
    """Last word of every repetition of two periods or more, by its first word and period."""
    up, length, prefixes = suffix_tree(words)
    # Splay trees over path segments, shallow states to the left; `up` leaves a segment at its root.
    left, right, ended = [0] * len(up), [0] * len(up), [-1] * len(up)
    found: dict[tuple[int, int], int] = {}

    def rotate(x: int, p: int) -> None:
        g = up[p]
        if g > 0 and left[g] == p:
            left[g] = x
        elif g > 0 and right[g] == p:
            right[g] = x
        else:
            ended[x] = ended[p]
        if left[p] == x:
            inner = left[p] = right[x]
            right[x] = p
        else:
            inner = right[p] = left[x]
            left[x] = p
        if inner:
            up[inner] = p
        up[p], up[x] = x, g

    for i, state in enumerate(prefixes):
        below, x = 0, state
        while x > 0:
            while (p := up[x]) > 0 and (left[p] == x or right[p] == x):
                g = up[p]
                if g > 0 and (left[g] == p or right[g] == p):
                    rotate(*((p, g) if (left[g] == p) == (left[p] == x) else (x, p)))
                    p = up[x]
                rotate(x, p)
            before = ended[x]
            if before >= 0 and i - before <= length[x]:
                found[before - length[x] + 1, i - before] = i
            if right[x]:
                ended[right[x]] = before
            right[x] = below
            below, x = x, up[x]
        ended[below] = i
    return found


def repeated_stretches(words: np.ndarray, shortest: int) -> Iterator[tuple[int, int]]:
    """Stretches ``(low, high)`` that hold all runs of ``shortest`` words or more."""
    phrase = -(-shortest // 2)
    factors = np.uint64(0x9E3779B97F4A7C15) ** np.arange(1, phrase + 1, dtype=np.uint64)
    open_ = [(0, len(words))]
    while open_:
        low, high = open_.pop()
        if high - low < shortest:
            continue
        part = words[low:high].astype(np.uint64)
        count = len(part) - phrase + 1
        phrases = np.zeros(count, np.uint64)
        for i, factor in enumerate(factors):
            phrases += part[i : i + count] * factor
        order = np.argsort(phrases)
        same = np.flatnonzero(np.diff(phrases[order]) == 0)
        if not len(same):
            continue
        edge = np.zeros(len(part) + 1, np.int64)
        again = np.unique(np.concatenate([order[same], order[same + 1]]))
        edge[again] += 1
        edge[again + phrase] -= 1
        covered = np.flatnonzero(np.diff(np.concatenate([[False], np.cumsum(edge[:-1]) > 0, [False]])))
        if len(covered) == 2 and covered[1] - covered[0] == len(part):
            yield low, high
        else:
            open_ += [(low + a, low + b) for a, b in covered.reshape(-1, 2).tolist()]


def runs_of(words: list, shortest: int = SHORTEST) -> list[tuple[int, int, int]]:
    """All runs as ``(start, length, period)``, by start, then period."""
    if len(words) < shortest:
        return []
    names: dict = {}
    numbers = np.fromiter((names.setdefault(w, len(names)) for w in words), np.int64, len(words))
    if len(names) == len(words):
        return []
    runs = []
    for low, high in repeated_stretches(numbers, shortest):
        for (start, period), end in squares(numbers[low:high].tolist()).items():
            length = end - start + 1
            if length >= max(shortest, 2 * period):
                runs.append((low + start, length, period))
    return sorted(runs, key=lambda r: (r[0], r[2]))


def collapse(words: list, runs: list[tuple[int, int, int]]) -> list:
    """The words that are in no run, or in the first period of every run that they are in."""
    if not runs:
        return words
    edge = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        edge[start + period] += 1
        edge[start + length] -= 1
    return [words[i] for i in np.flatnonzero(np.cumsum(edge[:-1]) == 0).tolist()]


def runs_and_rest(text: Column, shortest: int = SHORTEST) -> Column:
    """A struct ``runs, collapsed`` for whole texts.

    Words are separated by spaces, tabs and line breaks and compared exactly.
    ``collapsed`` has the words that are left when every run is cut down to its
    first period, joined by single spaces.  Null texts count as texts without words.
    """
    if shortest < 2:
        raise ValueError("a run has two words at least")

    @F.arrow_udf(RESULT)
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            found, rest = [], []
            for text in batch:
                words = (text.as_py() or b"").split()  # on bytes, this splits at ASCII alone
                runs = runs_of(words, shortest)
                found.append([dict(zip(("start", "length", "period"), r)) for r in runs])
                rest.append(b" ".join(collapse(words, runs)))
            run = pa.list_(pa.struct([(n, pa.int64()) for n in ("start", "length", "period")]))
            yield pa.StructArray.from_arrays([pa.array(found, run), pa.array(rest, pa.string())], ["runs", "collapsed"])

    return apply(text.cast("binary"))


def find_runs(docs: DataFrame, text: str = "text", shortest: int = SHORTEST) -> tuple[DataFrame, str]:
    """``docs`` with :func:`runs_and_rest` in a new struct column, and that column's name.

    Every row is judged by its own text: repeated rows give equal results, and an
    empty table gives an empty one.
    """
    name = free_name(docs, "repetition")
    return docs.withColumn(name, runs_and_rest(F.col(text), shortest)), name
