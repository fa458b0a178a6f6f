"""Find licence notices by their likeness to usual wordings and a trained classifier.

Single lines and paragraphs of several lines are compared with the titles, file
headers, identifiers, short licences and one-line notices of every licence family.
A multinomial logistic regression over word pairs, trained on these wordings
against ordinary lines of the corpus, then names the family of each passage that
is alike.  It reads only the pairs that passage and wordings share, so that a
notice counts the same within a long text as on its own.  The score that it must
reach is calibrated on ordinary lines kept aside.
"""

from __future__ import annotations

import math
from collections import defaultdict
from itertools import product

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprofile.functions.staging import staged
from tabprofile.llm.columns import checkpointed, unit_hash
from tabprofile.llm.licence_texts import IDENTIFIERS, TEXTS, TITLES

UNKNOWN = "unknown"
# How much ordinary lines weigh in training, against all known wordings together.
ORDINARY_WEIGHT = 10

# How notices name each licence family.
NAMES = {
    "MIT": ["MIT License", "MIT licence", "Expat License"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 license"],
    "GPL-2.0": ["GNU General Public License, version 2", "GNU GPL v2", "GPL-2.0 license"],
    "GPL-3.0": ["GNU General Public License, version 3", "GNU GPL v3", "GPL-3.0 license"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3", "GNU LGPL v3"],
    "AGPL-3.0": ["GNU Affero General Public License, version 3", "GNU AGPL v3"],
    "MPL-2.0": ["Mozilla Public License, version 2.0", "Mozilla Public License 2.0", "MPL 2.0"],
    "BSD": ["BSD License", "BSD 2-Clause License", "BSD 3-Clause License", "New BSD License"],
    "ISC": ["ISC License"],
    "CC0-1.0": ["CC0 1.0", "CC0 1.0 Universal Public Domain Dedication"],
    "CC-BY-4.0": ["CC BY 4.0", "Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"],
}
# How notices begin and end around the name.
OPENINGS = [
    "Licensed under the", "Licensed under", "Released under the", "Released under", "This work is licensed under the",
    "This work is licensed under", "This file is distributed under the terms of the", "This program is free software under the",
    "Content is available under", "You may use this software under the",
]
ENDINGS = ["", "See the LICENSE file for details", "All other rights reserved"]


def _words(text: Column) -> Column:
    """Lower-cased runs of letters and digits."""
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def _pairs(words: Column) -> Column:
    """Neighbouring words."""
    n = F.greatest(F.size(words) - 1, F.lit(0))
    return F.zip_with(F.slice(words, 1, n), F.slice(words, 2, n), lambda a, b: F.concat(a, F.lit(" "), b))


def notices(spark: SparkSession) -> DataFrame:
    """The known wordings: ``family, whole, pairs``.

    A passage must be nothing but a title to be like it (``whole``); other wordings
    may have text around them.
    """
    rows = [(" ".join((o, name, e)).strip(), family, False) for family, names in NAMES.items() for o, name, e in product(OPENINGS, names, ENDINGS)]
    rows += [(title, family, True) for family, titles in TITLES.items() for title in titles]
    rows += [(f"SPDX-License-Identifier: {name}", family, False) for family, names in IDENTIFIERS.items() for name in names]
    rows += [(text, family, False) for family, texts in TEXTS.items() for text in texts]
    table = spark.createDataFrame(rows, "text string, family string, whole boolean")
    return staged(table, "family", "whole", _words(F.col("text")).alias("words")).select("family", "whole", _pairs(F.col("words")).alias("pairs"))


def _marks(notice: DataFrame, likeness: float) -> DataFrame:
    """``pair, family, whole, template``: the pairs of which a passage must have one to be like a wording.

    Whoever has the share ``likeness`` of ``n`` pairs has at least one of any
    ``n - likeness * n + 1`` of them.  Those shared by the fewest families are taken.
    """
    templates = {(r["family"], r["whole"], tuple(sorted(set(r["pairs"])))) for r in notice.collect()}
    users = defaultdict(set)
    for family, _, pairs in templates:
        for pair in pairs:
            users[pair].add(family)
    rows = []
    for family, whole, pairs in sorted(templates):
        rarest = sorted(pairs, key=lambda p: (len(users[p]), -len(p), p))
        rows += [(p, family, whole, list(pairs)) for p in rarest[: len(pairs) - math.ceil(likeness * len(pairs) - 1e-9) + 1]]
    return notice.sparkSession.createDataFrame(rows, "pair string, family string, whole boolean, template array<string>")


def passages(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Every line, and every run of several lines with words: ``key, paragraph, lines, text``."""
    split = staged(docs.where(F.col(text).isNotNull()), F.col(key).alias("key"), F.split(F.col(text), "\n").alias("all"))
    known = staged(split, "key", "all", F.transform("all", lambda x: x.rlike(r"[\p{L}\p{N}]")).alias("worded"))
    worded = lambda i: F.coalesce(F.get("worded", i), F.lit(False))
    at = F.sequence(F.lit(0), F.size("all") - 1)
    starts = F.filter(at, lambda i: worded(i) & ~worded(i - 1))
    ends = F.filter(at, lambda i: worded(i) & ~worded(i + 1))
    runs = staged(known, "key", "all", F.filter(F.zip_with(starts, ends, lambda a, b: F.struct(a.alias("a"), (b - a + 1).alias("n"))), lambda r: r["n"] > 1).alias("runs"))
    passage = lambda at, n, x: F.struct(at.alias("paragraph"), n.alias("lines"), x.alias("text"))
    return runs.select(
        "key",
        F.inline(
            F.concat(
                F.transform("all", lambda x, i: passage(i, F.lit(1), x)),
                F.transform("runs", lambda r: passage(r["a"], r["n"], F.array_join(F.slice("all", r["a"] + 1, r["n"]), "\n"))),
            )
        ),
    )


def _with_pairs(found: DataFrame, pairs: list[str]) -> DataFrame:
    """``found`` with ``n``, the number of its word pairs, and ``pairs``, which of the given ones it has."""
    read = staged(found, *found.columns, _words(F.col("text")).alias("words"))
    known = F.array_distinct(F.filter(_pairs(F.col("words")), lambda p: p.isin(pairs)))
    return staged(read, *found.columns, (F.size("words") - 1).alias("n"), known.alias("pairs"))


def _alike(found: DataFrame, marks: DataFrame, likeness: float) -> DataFrame:
    """The passages that are like a known wording: ``key, paragraph, lines, text, likenesses, pairs``.

    ``likenesses`` has the best one for each family, and ``pairs`` are those shared with the wordings.
    """
    telling = sorted(r["pair"] for r in marks.select("pair").distinct().collect())
    marked = found.withColumn("pair", F.explode(F.filter("pairs", lambda p: p.isin(telling)))).join(F.broadcast(marks), "pair")
    compared = staged(marked, "key", "paragraph", "lines", "text", "family", "whole", "template", "n", F.array_intersect("template", "pairs").alias("shared"))
    size = F.when(F.col("whole"), F.greatest(F.size("template"), F.col("n"))).otherwise(F.size("template"))
    like = compared.withColumn("likeness", F.size("shared") / size).where(F.col("likeness") >= likeness)
    return like.groupBy("key", "paragraph", "lines", "text").agg(
        F.array(*[F.max(F.when(F.col("family") == f, F.col("likeness"))) for f in NAMES]).alias("likenesses"),
        F.array_distinct(F.flatten(F.collect_set("shared"))).alias("pairs"),
    )


def _scored(found: DataFrame, weights: DataFrame, families: list[str], intercepts: list[float]) -> DataFrame:
    """The likeliest licence of every passage in place of its ``pairs``: ``family, probability``."""
    same = [c for c in found.columns if c != "pairs"]
    hits = found.select(*same, F.explode("pairs").alias("pair")).dropDuplicates([*same, "pair"]).join(F.broadcast(weights), "pair")
    sums = hits.groupBy(*same).agg(F.array(*[F.sum(F.col("weights")[i]) + b for i, b in enumerate(intercepts)]).alias("logits"))
    top = F.array_max("logits")
    total = F.aggregate("logits", F.lit(0.0), lambda a, x: a + F.exp(x - top))
    licences = F.slice("logits", 2, len(families) - 1)  # the first class is `unknown`
    best = F.array_max(licences)
    names = F.array(*map(F.lit, families[1:]))
    return sums.select(*same, F.get(names, F.array_position(licences, best).cast("int") - 1).alias("family"), (F.exp(best - top) / total).alias("probability"))


def _ordinary(docs: DataFrame, key: str, text: str, pairs: list[str], marks: DataFrame, likeness: float) -> DataFrame:
    """Lines that neither consist of notice wording nor hold a notice: ``aside, pairs, count``.

    Lines of equal length with the same pairs are one row, as nothing else of them counts.
    """
    halves = docs.select((unit_hash(F.col(key), F.lit("aside")) < 0.5).alias("aside"), F.explode(F.split(F.col(text), "\n")).alias("text"))
    lines = _with_pairs(halves, pairs).where((F.col("n") > 0) & (2 * F.size("pairs") < F.col("n")))
    groups = lines.groupBy("aside", "n", F.array_sort("pairs").alias("pairs")).agg(F.count("*").alias("count"))
    known = checkpointed(groups.withColumn("key", F.monotonically_increasing_id()))
    held = _alike(known.select("key", F.lit(0).alias("paragraph"), F.lit(1).alias("lines"), F.lit("").alias("text"), "n", "pairs"), marks, likeness)
    return known.join(held.select("key"), "key", "left_anti").groupBy("aside", "pairs").agg(F.sum("count").alias("count"))


def _reached_by(scored: DataFrame, lines: int) -> float | None:
    """The highest probability that at least ``lines`` lines reach; the lowest of all if there are fewer."""
    number = scored.agg(F.sum("count")).first()[0]
    if not number:
        return None
    place = max(number - lines, 0) / max(number - 1, 1)
    return scored.agg(F.percentile("probability", F.lit(place), F.col("count"))).first()[0]


def scan(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    false_alarms: float = 0.001,
    likeness: float = 0.7,
) -> DataFrame:
    """Licence notices as rows ``key, paragraph, licence, probability, likeness, text``.

    ``paragraph`` is the first line of ``text``, from 0.  A notice of several lines is
    one row with all lines from the blank line before it to the next one, unless one
    of them names the same licence by itself.  The classifier learns what is not a licence from
    the lines of one half of all documents; the other half sets the probability
    that no more than ``false_alarms`` of ordinary lines reach.
    ``likeness`` is the share of a known wording's word pairs that a notice must
    contain.  Null and empty texts give no rows; repeated rows are one notice.
    """
    spark = docs.sparkSession
    notice = checkpointed(notices(spark))
    pairs = sorted(r["pair"] for r in notice.select(F.explode("pairs").alias("pair")).distinct().collect())
    marks = checkpointed(_marks(notice, likeness))
    families = [UNKNOWN, *NAMES]

    ordinary = checkpointed(_ordinary(docs, key, text, pairs, marks, likeness))
    total = {r["aside"]: r["lines"] for r in ordinary.groupBy("aside").agg(F.sum("count").alias("lines")).collect()}

    number = F.create_map(*[F.lit(x) for i, f in enumerate(families) for x in (f, float(i))])
    # All ordinary lines together weigh the same in a corpus of any size.
    weight = F.col("count") * (ORDINARY_WEIGHT * notice.count() / total.get(False, 1))
    examples = notice.select(number[F.col("family")].alias("label"), "pairs", F.lit(1.0).alias("weight")).unionByName(
        ordinary.where("not aside").select(F.lit(0.0).alias("label"), "pairs", weight.alias("weight"))
    )
    counter = CountVectorizerModel.from_vocabulary(pairs, inputCol="pairs", outputCol="features").setBinary(True)
    model = LogisticRegression(family="multinomial", weightCol="weight", regParam=2e-4, elasticNetParam=0.5, maxIter=60).fit(counter.transform(examples.repartition(4)))
    matrix = model.coefficientMatrix.toArray()
    # Without ordinary paragraphs there is no class for them; it then has no weight.
    rows = [(p, [float(x) for x in matrix[:, i]]) for i, p in enumerate(counter.vocabulary) if matrix[:, i].any()]
    weights = spark.createDataFrame(rows, "pair string, weights array<double>")
    intercepts = [float(x) for x in model.interceptVector]

    def score(found: DataFrame) -> DataFrame:
        return _scored(found, weights, families, intercepts)

    scored = score(ordinary.where("aside").where(F.size("pairs") > 0)).groupBy("probability").agg(F.sum("count").alias("count"))
    high = _reached_by(scored, int(total.get(True, 0) * false_alarms) + 1)

    alike = _alike(_with_pairs(passages(docs, key, text), pairs), marks, likeness)
    of_family = F.get("likenesses", F.array_position(F.array(*map(F.lit, NAMES)), F.col("family")).cast("int") - 1)
    likely = score(alike).where(F.col("probability") > max(0.5, high or 0.0)).withColumn("likeness", of_family)
    found = checkpointed(likely.where(F.col("likeness").isNotNull()))
    line, run = found.where("lines = 1").alias("line"), found.where("lines > 1").alias("run")
    within = F.col("line.paragraph").between(F.col("run.paragraph"), F.col("run.paragraph") + F.col("run.lines") - 1)
    same = F.col("line.key").eqNullSafe(F.col("run.key")) & (F.col("line.family") == F.col("run.family"))
    return line.unionByName(run.join(line, same & within, "left_anti")).select(
        F.col("key").alias(key), "paragraph", F.col("family").alias("licence"), "probability", "likeness", F.col("text").alias(text)
    )
