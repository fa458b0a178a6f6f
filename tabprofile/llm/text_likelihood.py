"""How likely texts are, by prediction by partial matching over the corpus' words.

A text is read as lower-cased words, each closed by a boundary, and an empty word
at the end.  Every byte is predicted from the longest known context:

1. all bytes since the last boundary: a node of the trie of the corpus' words;
2. the last two bytes, the last one, none, and last any byte at all.

A byte that never followed a context costs an escape to the next shorter one, where
bytes already ruled out are excluded.  How likely escapes are in the trie is learned
from the trie itself: every occurrence of a byte is taken out once, and contexts with
about as many occurrences and different bytes tell how often it was the only one of
its kind.  In short contexts, an escape is as likely as one more occurrence of every
different byte.  Counts are frozen after training.

The trie grows with the corpus and is never in one place.  The distinct words are
sorted and dealt to tasks in ranges, in which every node is a run of neighbouring
words.  Only nodes on the border of two ranges need counts from elsewhere; these
few, and the table of two-byte contexts (at most 257 cubed counts), are sent to all
tasks.  Texts look up their words' likelihoods there: frequent words, of which there
can be no more than ``FREQUENT``, in a table that all tasks have, others by a join.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabprofile.llm.columns import checkpointed, free_name
from tabprofile.llm.scratch import Scratch

# A word is frequent if it is at least this part of all words.
FREQUENT = 400_000
# Different words that a task counts before it hands them on.
TOGETHER = 200_000
# The symbol at both ends of a word, after the 256 bytes.
BOUNDARY, SYMBOLS = 256, 257
STATISTICS = ["table", "prefix", "code", "n"]
PARTIAL = "n_tokens long, known long, base double, score double, rare array<struct<token:binary,times:long>>"


def tokens(text: bytes) -> list[bytes]:
    """Lower-cased words and the empty word that ends every text."""
    return [*text.lower().split(), b""]  # on bytes, both treat ASCII alone


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count words as ``token, n, times``: in the texts to learn from, and in all texts."""

    def rows(learned: Counter, others: Counter) -> Iterator[pa.RecordBatch]:
        for words, share in ((learned, 1), (others, 0)):
            times = np.fromiter(words.values(), np.int64, len(words))
            yield pa.RecordBatch.from_arrays([pa.array(list(words), pa.binary()), pa.array(times * share), pa.array(times)], ["token", "n", "times"])

    learned, others = Counter(), Counter()
    for batch in batches:
        for text, learn in zip(batch["text"], batch["learn"].to_pylist()):
            (learned if learn else others).update(tokens(text.as_py() or b""))
            if len(learned) + len(others) > TOGETHER:
                yield from rows(learned, others)
                learned, others = Counter(), Counter()
    yield from rows(learned, others)


@dataclass
class ShortContexts:
    """Counts of the symbol after every two symbols, given as ``first * 257² + second * 257 + next``."""

    grams: np.ndarray
    counts: np.ndarray
    known: dict = field(default_factory=dict)

    def __post_init__(self):
        self.levels = []
        for size in (SYMBOLS**2, SYMBOLS, 1):
            context, at = np.unique(self.grams // SYMBOLS % size, return_inverse=True)
            table = np.zeros((len(context), SYMBOLS))
            np.add.at(table, (at, self.grams % SYMBOLS), self.counts)
            self.levels.append((size, dict(zip(context.tolist(), table))))

    def log10(self, context: int, symbol: int, excluded: np.ndarray | None = None) -> float:
        """Likelihood of a symbol after the last two, when the ``excluded`` ones are ruled out."""
        if excluded is None and (context, symbol) in self.known:
            return self.known[context, symbol]
        ruled_out, found = np.zeros(SYMBOLS, bool) if excluded is None else excluded.copy(), 0.0
        for size, table in self.levels:
            counts = table.get(context % size)
            if counts is None:
                continue
            counts = np.where(ruled_out, 0, counts)
            kinds = np.count_nonzero(counts)
            if not kinds:
                continue
            whole = counts.sum() + kinds
            if counts[symbol]:
                found += math.log10(counts[symbol] / whole)
                break
            found += math.log10(kinds / whole)
            ruled_out |= counts > 0
        else:
            found -= math.log10(SYMBOLS - ruled_out.sum())
        if excluded is None:
            self.known[context, symbol] = found
        return found


class SortedWords:
    """One range of the sorted, distinct words with their counts."""

    def __init__(self, batches: Iterator[pa.RecordBatch]):
        table = pa.Table.from_batches(batches, pa.schema([("token", pa.binary()), ("n", pa.int64()), ("times", pa.int64())]))
        self.words = table["token"].to_pylist()
        self.n, self.times = table["n"].to_numpy(), table["times"].to_numpy()
        self.size = np.fromiter(map(len, self.words), np.int64, len(self.words))
        self.start = np.cumsum(self.size) - self.size
        self.data = np.frombuffer(b"".join(self.words) + b"\0", np.uint8)

    def symbol(self, rows: np.ndarray, depth: int) -> np.ndarray:
        """What follows the first ``depth`` bytes of words at least that long."""
        at = np.minimum(self.start[rows] + depth, len(self.data) - 1)
        return np.where(self.size[rows] > depth, self.data[at].astype(np.int64), BOUNDARY)

    def level(self, rows: np.ndarray, node: np.ndarray, depth: int) -> Level:
        """The nodes ``depth`` bytes deep that hold the given words, numbered by ``node``."""
        following = self.symbol(rows, depth)
        new_node = np.diff(node, prepend=-1) != 0
        new_edge = new_node | (np.diff(following, prepend=-1) != 0)
        first = np.flatnonzero(new_edge)
        here = np.add.reduceat(self.n[rows], first)
        return Level(following[first], np.cumsum(new_edge) - 1, first, np.cumsum(new_node)[first] - 1, here)

    def on_border(self, rows: np.ndarray, deep: dict[bytes, int], depth: int) -> list[tuple[int, bytes]]:
        """Places in ``rows`` of words whose first ``depth`` bytes other ranges have too."""
        found = []
        for i in {0, len(self.words) - 1}:
            at = int(np.searchsorted(rows, i))
            if depth <= deep.get(self.words[i], -1) and at < len(rows) and rows[at] == i:
                found.append((at, self.words[i]))
        return found


@dataclass
class Level:
    """Edges of the trie at one depth: their symbol, first word, node and count; ``edge`` has each word's edge."""

    symbol: np.ndarray
    edge: np.ndarray
    first: np.ndarray
    node: np.ndarray
    count: np.ndarray


class Escapes:
    """How often a byte was new to a context, by the context's occurrences and different bytes so far."""

    def __init__(self):
        self.new, self.all = np.zeros((64, 10)), np.zeros((64, 10))

    @staticmethod
    def _place(total: np.ndarray, kinds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return np.frexp(total)[1], np.frexp(kinds)[1]

    def learn(self, total: np.ndarray, kinds: np.ndarray, once: np.ndarray, times: np.ndarray | int = 1) -> None:
        """Take every occurrence out of its context once; ``once`` counts the bytes that occurred once."""
        some = total > 1
        total, kinds, once, times = (np.broadcast_to(x, total.shape)[some].astype(float) for x in (total, kinds, once, times))
        without = self._place(total - 1, np.maximum(kinds - 1, 1))
        np.add.at(self.new, without, once * times)
        np.add.at(self.all, without, once * times)
        np.add.at(self.all, self._place(total - 1, kinds), (total - once) * times)

    def share(self, total: np.ndarray, kinds: np.ndarray) -> np.ndarray:
        place = self._place(np.asarray(total, float), np.asarray(kinds, float))
        return (self.new[place] + 0.5) / (self.all[place] + 1)


def common_length(a: bytes, b: bytes) -> int:
    """How many bytes two words have in common from their start."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if a[:middle] == b[:middle] else (low, middle - 1)
    return low


def borders(ranges: list[tuple[bytes, bytes]]) -> dict[bytes, int]:
    """For the words at the ends of neighbouring ranges, how long the prefixes are that both ranges have."""
    deep: dict[bytes, int] = {}
    for (_, last), (first, _) in zip(ranges, ranges[1:]):
        shared = common_length(last, first)
        for word in (last, first):
            deep[word] = max(deep.get(word, -1), shared)
    return deep


def _statistics(deep: dict[bytes, int]):
    """Counts after two symbols, and those after every prefix that the range has in common with another."""

    def batch(code: np.ndarray, n: np.ndarray, table: str, prefix: bytes | None) -> pa.RecordBatch:
        columns = [pa.array([table] * len(n), pa.string()), pa.array([prefix] * len(n), pa.binary()), pa.array(code, pa.int64()), pa.array(n)]
        return pa.RecordBatch.from_arrays(columns, STATISTICS)

    def summed(keys: np.ndarray, n: np.ndarray, table: str, prefix: bytes | None = None) -> pa.RecordBatch:
        key, at = np.unique(keys, return_inverse=True)
        return batch(key, np.bincount(at, n, len(key)).astype(np.int64), table, prefix)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = SortedWords(batches)
        step = 1 << 16
        for low in range(0, len(own.words), step):
            size, n = own.size[low : low + step] + 1, own.n[low : low + step]
            # The words of this step one after another, each with its boundary.
            ends = np.cumsum(size)
            symbols = np.full(ends[-1] + 2, BOUNDARY, np.int64)
            inside, starts = np.ones(ends[-1], bool), np.zeros(ends[-1], bool)
            inside[ends - 1], starts[ends - size] = False, True
            first = own.start[low]
            symbols[2:][inside] = own.data[first : first + inside.sum()]
            before = np.where(starts, BOUNDARY, symbols[:-2])
            code = (before * SYMBOLS + symbols[1:-1]) * SYMBOLS + symbols[2:]
            weight = np.repeat(n, size)
            yield summed(code[weight > 0], weight[weight > 0], "short")
        escapes = learn_escapes(own, deep)
        for kind, table in (("new", escapes.new), ("all", escapes.all)):
            some = np.flatnonzero(table)
            yield batch(some, table.ravel()[some].astype(np.int64), kind, None)
        done = set()
        for word in {w: None for w in (own.words[:1] + own.words[-1:]) if w in deep}:
            rows = np.arange(len(own.words))
            for depth in range(deep[word] + 1):
                following = own.symbol(rows, depth)
                if word[:depth] not in done:
                    done.add(word[:depth])
                    yield summed(following, own.n[rows], "border", word[:depth])
                if depth < len(word):
                    rows = rows[following == word[depth]]

    return apply


def _likelihoods(deep: dict[bytes, int], shared: dict[bytes, np.ndarray], short: ShortContexts, escapes: Escapes):
    """The likelihood of every word of a range, its boundary included."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = SortedWords(batches)
        yield pa.RecordBatch.from_arrays(
            [pa.array(own.words, pa.binary()), pa.array(own.n), pa.array(own.times), pa.array(word_scores(own, deep, shared, short, escapes))],
            ["token", "n", "times", "score"],
        )

    return apply


def learn_escapes(own: SortedWords, deep: dict[bytes, int]) -> Escapes:
    """Escapes in all nodes of a range but those that other ranges have too."""
    escapes, depth = Escapes(), 0
    rows, node = np.arange(len(own.words)), np.zeros(len(own.words), np.int64)
    while len(rows):
        level = own.level(rows, node, depth)
        inside = np.ones(level.node[-1] + 1, bool)
        for at, _ in own.on_border(rows, deep, depth):
            inside[level.node[level.edge[at]]] = False
        total, kinds, once = (np.bincount(level.node, x)[inside] for x in (level.count, level.count > 0, level.count == 1))
        escapes.learn(total, kinds, once)
        single, more, left = _paths(own, rows, level, deep, depth)
        n = own.n[rows[single]]
        escapes.learn(n, np.ones(len(n)), n == 1, left[single])
        rows, node, depth = rows[more], level.edge[more], depth + 1
    return escapes


def _paths(own: SortedWords, rows: np.ndarray, level: Level, deep: dict[bytes, int], depth: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which words are alone on their path from here, which go on with others, and how many symbols are left."""
    left = own.size[rows] - depth
    alone = np.bincount(level.edge)[level.edge] == 1
    for at, _ in own.on_border(rows, deep, depth + 1):
        alone[at] = False
    return alone & (left > 0), ~alone & (left > 0), left


def word_scores(own: SortedWords, deep: dict[bytes, int], shared: dict[bytes, np.ndarray], short: ShortContexts, escapes: Escapes) -> np.ndarray:
    """Walk down the trie, all words at once: at every depth, a node is a run of words with equal prefix."""
    score, depth = np.zeros(len(own.words)), 0
    rows, node = np.arange(len(own.words)), np.zeros(len(own.words), np.int64)
    while len(rows):
        level = own.level(rows, node, depth)
        symbol, edge, of, here = level.symbol, level.edge, level.node, level.count.astype(np.float64)
        total, kinds = np.bincount(of, here), np.bincount(of, here > 0)
        elsewhere: dict[int, np.ndarray] = {}
        for at, word in own.on_border(rows, deep, depth):
            # This node has words in other ranges too; its counts are those of all ranges.
            counts, this = shared[word[:depth]], of[edge[at]]
            mine = slice(*np.searchsorted(of, [this, this + 1]))
            here[mine] = counts[symbol[mine]]
            total[this], kinds[this], elsewhere[this] = counts.sum(), np.count_nonzero(counts), counts > 0
        trained = here > 0
        escape = np.where(total > 0, escapes.share(total, kinds), 1.0)
        cost = np.log10(np.where(trained, here * (1 - escape[of]), 1) / np.maximum(total, 1)[of])
        for e in np.flatnonzero(~trained).tolist():
            # Nothing learned goes on like this: escape, then predict from short contexts.
            excluded = elsewhere.get(of[e])
            if excluded is None:
                mine = np.arange(*np.searchsorted(of, [of[e], of[e] + 1]))
                excluded = np.zeros(SYMBOLS, bool)
                excluded[symbol[mine[trained[mine]]]] = True
            cost[e] = math.log10(escape[of[e]]) + short.log10(_context(own.words[rows[level.first[e]]], depth), int(symbol[e]), excluded)
        score[rows] += cost[edge]
        for row in rows[~trained[edge]].tolist():
            word = own.words[row]
            for i in range(depth + 1, len(word) + 1):
                score[row] += short.log10(_context(word, i), word[i] if i < len(word) else BOUNDARY)

        # Words alone on their path have one way to go on, seen as often as the word.
        single, more, left = _paths(own, rows, level, deep, depth)
        single, more = single & trained[edge], more & trained[edge]
        n = own.n[rows[single]]
        score[rows[single]] += left[single] * np.log10(1 - escapes.share(n, np.ones(len(n))))
        rows, node, depth = rows[more], edge[more], depth + 1
    return score


def _context(word: bytes, at: int) -> int:
    """The two symbols before position ``at`` of a word."""
    return (word[at - 2] if at > 1 else BOUNDARY) * SYMBOLS + (word[at - 1] if at else BOUNDARY)


def learn_words(docs: DataFrame, text: Column, learn: Column) -> DataFrame:
    """All words of the corpus with their log10 likelihood, as ``token, n, times, score``."""
    spark = docs.sparkSession
    pairs = docs.select(text.cast("binary").alias("text"), F.coalesce(learn, F.lit(False)).alias("learn"))
    counts = pairs.mapInArrow(_counted, "token binary, n long, times long").groupBy("token").agg(F.sum("n").alias("n"), F.sum("times").alias("times"))
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # The checkpoint fixes which task has which words.
    words = checkpointed(counts.repartitionByRange(ranges, "token").sortWithinPartitions("token"))
    ends = words.withColumn("range", F.spark_partition_id()).groupBy("range").agg(F.min("token"), F.max("token")).collect()
    deep = borders([(bytes(low), bytes(high)) for _, low, high in sorted(ends)])
    statistics = words.mapInArrow(_statistics(deep), "table string, prefix binary, code long, n long")
    found = statistics.groupBy("table", "prefix", "code").agg(F.sum("n").alias("n")).toPandas()
    tables = dict(tuple(found.groupby("table")))
    none = found[:0]
    grams = tables.get("short", none)
    short = ShortContexts(grams["code"].to_numpy(np.int64), grams["n"].to_numpy(np.float64))
    escapes = Escapes()
    for name, table in (("new", escapes.new), ("all", escapes.all)):
        counts = tables.get(name, none)
        table.ravel()[counts["code"].to_numpy(np.int64)] = counts["n"].to_numpy(np.float64)
    shared: dict[bytes, np.ndarray] = {}
    for prefix, code, n in tables.get("border", none)[["prefix", "code", "n"]].itertuples(index=False):
        shared.setdefault(bytes(prefix), np.zeros(SYMBOLS))[code] = n
    for counts in shared.values():
        escapes.learn(*(np.array([x]) for x in (counts.sum(), np.count_nonzero(counts), np.count_nonzero(counts == 1))))
    return words.mapInArrow(_likelihoods(deep, shared, short, escapes), "token binary, n long, times long, score double")


def _summed(frequent: dict[bytes, tuple]):
    """Add up the frequent words of every text and list the others."""

    @F.arrow_udf("struct<" + ",".join(":".join(c.split(" ", 1)) for c in PARTIAL.split(", ")) + ">")
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            rows = []
            for text in batch:
                words = tokens(text.as_py() or b"")
                known, base, score, rare = 0, 0.0, 0.0, []
                for word, times in Counter(words).items():
                    if word in frequent:
                        k, b, s = frequent[word]
                        known, base, score = known + times * k, base + times * b, score + times * s
                    else:
                        rare.append((word, times))
                rows.append((len(words), known, base, score, rare))
            counts = [pa.array([r[i] for r in rows], t) for i, t in enumerate([pa.int64(), pa.int64(), pa.float64(), pa.float64()])]
            ends = np.cumsum([0, *(len(r[4]) for r in rows)]).astype(np.int32)
            pairs = [p for r in rows for p in r[4]]
            pair = pa.StructArray.from_arrays([pa.array([p[0] for p in pairs], pa.binary()), pa.array([p[1] for p in pairs], pa.int64())], ["token", "times"])
            yield pa.StructArray.from_arrays([*counts, pa.ListArray.from_arrays(ends, pair)], ["n_tokens", "known", "base", "score", "rare"])

    return apply


def score(docs: DataFrame, learn: Column, text: str = "text") -> tuple[DataFrame, str]:
    """Learn from the texts where ``learn`` holds and give the likelihood of all.

    Returns the other columns of ``docs`` and the name of a new struct column
    ``n_tokens, n_known, train_tokens, base, score``.  Words, the end of a text
    included, are known if a text to learn from has them, ``train_tokens`` is the
    number of words learned.  ``base`` is the log10 likelihood if words were drawn
    by their smoothed frequency alone, ``score`` the model's.  Unlike ``score``, ``base``
    gives every unknown word the same likelihood, however many there could be.

    Null texts count as empty, rows where ``learn`` is null aren't learned from, and
    repeated rows count as often as they occur.  Without anything to learn, all
    bytes are equally likely.
    """
    spark, place, row = docs.sparkSession, free_name(docs, "likelihood"), free_name(docs, "row")
    scratch = Scratch(spark)
    words = scratch.write(learn_words(docs, F.col(text), learn), "words")
    total, everywhere, kinds = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.sum("times"), F.count_if(F.col("n") > 0)).first()
    base = F.log10((F.col("n") + 0.1) / (total + 0.1 * (kinds + 1)))
    rated = words.select("token", "times", (F.col("n") > 0).cast("long").alias("known"), base.alias("base"), "score")
    often = rated.where(F.col("times") * FREQUENT >= everywhere).drop("times").collect() if everywhere else []

    summed = _summed({bytes(token): tuple(values) for token, *values in often})
    partial = docs.withColumn(place, summed(F.col(text).cast("binary"))).drop(text).withColumn(row, F.monotonically_increasing_id())
    partial = scratch.write(partial, "texts")
    more = free_name(partial, "rare_words")
    added = F.struct(*[F.sum(F.col("word.times") * F.col(c)).alias(c) for c in ("known", "base", "score")])
    rare = partial.select(row, F.explode(f"{place}.rare").alias("word")).join(
        rated.drop("times"), F.col("word.token") == F.col("token")
    )
    both = partial.join(rare.groupBy(row).agg(added.alias(more)), row, "left")
    whole = lambda part, name: (F.col(f"{place}.{part}") + F.coalesce(F.col(f"{more}.{part}"), F.lit(0))).alias(name)
    result = F.struct(
        f"{place}.n_tokens", whole("known", "n_known"), F.lit(total).cast("long").alias("train_tokens"), whole("base", "base"), whole("score", "score")
    )
    return both.withColumn(place, result).drop(row, more), place
