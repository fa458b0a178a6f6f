"""Quality rules learned as a decision list from labelled documents.

Every text is reduced to a few statistics.  Rules that recognise bad documents
are then learned one after another (sequential covering): a rule grows by the
threshold that best separates bad from good among the labelled documents it
still covers, is pruned on documents kept aside, and the documents it covers are
set apart before the next rule is learned.  The list becomes one conditional
expression, so applying it costs no more than reading the statistics.

Learning works on histograms that Spark aggregates over all labelled documents;
the driver sees a few numbers per statistic and threshold.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabprofile.functions.staging import staged
from tabprofile.llm.columns import WORD_SPACE, checkpointed, unit_hash, words

WINDOW = 3
# Low bits of a sorted window key hold its position, the others a hash of its words.
POSITION = (1 << 26) - 1

# The most thresholds tried per feature, the most conditions in a rule and rules in a list.
THRESHOLDS, CONDITIONS, RULES = 48, 3, 8


def text_statistics(docs: DataFrame, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Statistics of whole texts beside the columns in ``keep``; all are 0 for null.

    ``n_words``; ``word_chars``, the characters in words; ``n_symbols``, characters of
    ``#*$%&|<>``; ``n_marks``, characters in words that are neither letters nor
    digits; ``n_capitals``; ``n_dup_lines``, lines with a word that equal an earlier
    line; ``n_repeat_words``, words inside three-word windows that occur twice or
    more, the first occurrence included.
    """
    value = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(value, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counted = staged(
        docs,
        *keep,
        words(value).alias("_words"),
        F.char_length(F.regexp_replace(value, WORD_SPACE, "")).cast("long").alias("word_chars"),
        F.regexp_count(value, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.regexp_count(value, F.lit(r"[^\p{L}\p{M}\p{N}\x20\x09-\x0D]")).cast("long").alias("n_marks"),
        F.regexp_count(value, F.lit(r"\p{Lu}")).cast("long").alias("n_capitals"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
    )
    done = [*keep, "word_chars", "n_symbols", "n_marks", "n_capitals", "n_dup_lines"]
    at = lambda i: F.get("_words", i.cast("int"))
    window = lambda i: F.xxhash64(*[at(i + k) for k in range(WINDOW)])
    starts = F.when(F.size("_words") >= WINDOW, F.sequence(F.lit(0), F.size("_words") - WINDOW)).otherwise(F.array().cast("array<int>"))
    keyed = staged(
        counted,
        *done,
        "_words",
        F.sort_array(F.transform(starts, lambda i: window(i).bitwiseAND(F.lit(~POSITION)).bitwiseOR(i.cast("long")))).alias("_keys"),
    )

    def equal(x: Column, y: Column) -> Column:
        p, q = x.bitwiseAND(F.lit(POSITION)), y.bitwiseAND(F.lit(POSITION))
        same_hash = x.bitwiseXOR(y) <= F.lit(POSITION)
        return reduce(lambda a, b: a & b, [at(p + k) == at(q + k) for k in range(WINDOW)], (x.bitwiseXOR(y) >= 0) & same_hash)

    def repeated(x: Column, i: Column) -> Column:
        return F.coalesce(equal(x, F.get("_keys", i - 1)), F.lit(False)) | F.coalesce(equal(x, F.get("_keys", i + 1)), F.lit(False))

    def clashes(x: Column, i: Column) -> Column:
        before = F.get("_keys", i - 1)
        return (i > 0) & (x.bitwiseXOR(before).between(0, POSITION)) & ~equal(x, before)

    # Equal windows lie next to each other unless another window has their hash.
    # Such texts, and those with too many words for a position, sort the words themselves.
    sorted_windows = F.sort_array(F.transform(starts, lambda i: F.struct(*[at(i + k).alias(f"w{k}") for k in range(WINDOW)], i.cast("long").alias("at"))))
    marked = staged(
        keyed,
        *done,
        "_words",
        "_keys",
        F.when((F.size("_words") > POSITION) | F.exists(F.transform("_keys", clashes), lambda clash: clash), sorted_windows).alias("_sorted"),
    )
    same = lambda x, y: F.coalesce(reduce(lambda a, b: a & b, [x[f"w{k}"] == y[f"w{k}"] for k in range(WINDOW)]), F.lit(False))
    twice = F.filter("_sorted", lambda x, i: same(x, F.get("_sorted", i - 1)) | same(x, F.get("_sorted", i + 1)))
    by_hash = F.transform(F.filter("_keys", repeated), lambda x: x.bitwiseAND(F.lit(POSITION)))
    found = staged(
        marked,
        *done,
        F.size("_words").cast("long").alias("n_words"),
        F.sort_array(F.when(F.col("_sorted").isNull(), by_hash).otherwise(F.transform(twice, lambda x: x["at"]))).alias("_repeats"),
    )
    fresh = F.transform("_repeats", lambda p, i: F.least(F.lit(WINDOW), F.coalesce(F.get("_repeats", i + 1) - p, F.lit(WINDOW))).cast("long"))
    return found.select(*done, "n_words", F.aggregate(fresh, F.lit(0).cast("long"), lambda a, x: a + x).alias("n_repeat_words"))


def features() -> dict[str, Column]:
    """What rules may test, in terms of :func:`text_statistics`."""
    letters, many = F.greatest("word_chars", F.lit(1)), F.greatest("n_words", F.lit(1))
    return {
        "word_length": F.col("word_chars") / many,
        "symbol_share": F.col("n_symbols") / letters,
        "mark_share": F.col("n_marks") / letters,
        "capital_share": F.col("n_capitals") / letters,
        "repeat_share": F.col("n_repeat_words") / many,
        "dup_line_share": F.col("n_dup_lines") / many,
    }


@dataclass(frozen=True)
class Condition:
    """``feature > threshold``, or ``feature <= threshold`` if not ``above``."""

    feature: str
    above: bool
    threshold: float

    def holds(self) -> Column:
        value = features()[self.feature]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.6g}"


def learn(labelled: DataFrame, bad: str, key: str, precision: float = 0.9, least_share: float = 0.002) -> list[list[Condition]]:
    """Rules for bad documents, each a list of conditions that must all hold.

    ``labelled`` has the statistics, a boolean column ``bad`` and a ``key`` that
    decides which third of the documents is used for pruning.  A rule is accepted
    if at least ``precision`` of the documents it covers there are bad and it
    covers at least ``least_share`` of all.  Rows without a label are ignored;
    without bad documents the list is empty.
    """
    names = list(features())
    rows = labelled.where(F.col(bad).isNotNull())
    values = rows.select(F.col(bad).cast("int").alias("bad"), (unit_hash(F.col(key), F.lit("prune")) < 1 / 3).alias("aside"), *[c.alias(n) for n, c in features().items()])
    steps = [i / THRESHOLDS for i in range(THRESHOLDS)]
    cuts = values.agg(*[F.percentile_approx(n, steps, 2000).alias(n) for n in names]).first()
    if cuts[names[0]] is None:
        return []
    cuts = {n: sorted(set(cuts[n])) for n in names}
    # A value's bin is the number of thresholds below it, so `bin > i` says it exceeds threshold i.
    binned = checkpointed(
        values.select("bad", "aside", *[F.size(F.filter(F.array(*map(F.lit, cuts[n])), lambda t: t < F.col(n))).alias(n) for n in names])
        .groupBy("bad", "aside", *names)
        .agg(F.count("*").alias("n"))
    )
    test = lambda c: F.col(c[0]) > c[2] if c[1] else F.col(c[0]) <= c[2]
    every = lambda conditions: reduce(lambda a, b: a & b, map(test, conditions), F.lit(True))
    total = binned.agg(F.sum("n")).first()[0]

    rules, left = [], binned
    while len(rules) < RULES:
        rule = _grown(left.where("not aside"), names, every)
        if not rule:
            break
        # Prune: the shortest beginning of the rule that does best on documents kept aside.
        ends = [every(rule[: i + 1]) for i in range(len(rule))]
        sums = [F.sum(F.when(e, F.col("n") * v)) for e in ends for v in (F.col("bad"), F.lit(1))]
        got = left.where("aside").agg(*[s.alias(f"s{i}") for i, s in enumerate(sums)]).first()
        tried = [((got[2 * i] or 0) / (got[2 * i + 1] or 1), -i, got[2 * i + 1] or 0) for i in range(len(rule))]
        share, end, covered = max(tried)
        if share < precision or 3 * covered < least_share * total:
            break
        rule = rule[: 1 - end]
        rules.append([Condition(n, above, cuts[n][i]) for n, above, i in rule])
        left = left.where(~every(rule))
    return _centred(rules, values)


def _centred(rules: list[list[Condition]], values: DataFrame) -> list[list[Condition]]:
    """Move every threshold to the middle of the gap between the values on its two sides."""
    tests = [c for rule in rules for c in rule]
    if not tests:
        return rules
    sides = [
        x
        for c in tests
        for x in (F.max(F.when(F.col(c.feature) <= c.threshold, F.col(c.feature))), F.min(F.when(F.col(c.feature) > c.threshold, F.col(c.feature))))
    ]
    near = values.agg(*[s.alias(f"s{i}") for i, s in enumerate(sides)]).first()
    moved = iter([replace(c, threshold=(near[2 * i] + near[2 * i + 1]) / 2) for i, c in enumerate(tests)])
    return [[next(moved) for _ in rule] for rule in rules]


def _grown(rows: DataFrame, names: list[str], every) -> list[tuple[str, bool, int]]:
    """Add the threshold with the largest information gain until only bad documents are covered."""
    rule: list[tuple[str, bool, int]] = []
    while len(rule) < CONDITIONS:
        cells = F.explode(F.array(*[F.struct(F.lit(n).alias("feature"), F.col(n).alias("bin")) for n in names])).alias("cell")
        counts = (
            rows.where(every(rule)).select("bad", "n", cells).groupBy("cell.feature", "cell.bin")
            .agg(F.sum(F.col("n") * F.col("bad")).alias("bad"), F.sum("n").alias("n")).collect()
        )
        by = {n: sorted((r["bin"], r["bad"], r["n"]) for r in counts if r["feature"] == n) for n in names}
        bad, n = (sum(r[i] for r in by[names[0]]) for i in (1, 2))
        if not bad or bad == n:
            break
        best = (0.0, None)
        for name in names:
            below_bad = below = 0
            for value, b, m in by[name][:-1]:
                below_bad, below = below_bad + b, below + m
                for above, p, k in ((False, below_bad, below), (True, bad - below_bad, n - below)):
                    gain = p * (math.log2((p + 1e-9) / k) - math.log2(bad / n)) if p else 0.0
                    best = max(best, (gain, (name, above, value)), key=lambda x: x[0])
        if best[1] is None:
            break
        rule.append(best[1])
    return rule


def first_match(rules: list[list[Condition]]) -> Column:
    """The number, from 1, of the first rule that a document meets; null if none does."""
    out = F.lit(None).cast("int")
    for i, rule in reversed(list(enumerate(rules, 1))):
        out = F.when(reduce(lambda a, b: a & b, [c.holds() for c in rule]), i).otherwise(out)
    return out
