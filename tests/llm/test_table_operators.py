"""Sharding, mixing, url, licence and neighbour operators on small tables made up for the tests."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabprofile.llm import licences, mixing, neighbours, queries, sharding, url_filter
from tabprofile.llm.licence_texts import TEXTS


def test_shards_are_even_and_numbered_without_gaps(spark):
    draw = random.Random(3)
    rows = [(i, "x" * draw.randint(0, 400)) for i in range(1500)]
    rows += [(2000 + i, "the same text again") for i in range(1000)] + [(1, rows[1][1]), (None, None), (7000, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("shard", F.lit("mine"))
    got = sharding.shard(docs, 4).collect()
    slots, sizes = defaultdict(list), Counter()
    for r in got:
        slots[r["shard"]].append(r["slot"])
        sizes[r["shard"]] += r["size"]
    assert len(got) == len(rows) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(sizes.values()) - min(sizes.values()) < 0.03 * sum(sizes.values()) / 4
    assert sharding.shard(docs.limit(0), 4).count() == 0


def test_copies_stay_together_beside_a_frequent_text(spark):
    rows = [(i, f"text number {i // 2:06d}") for i in range(12_000)] + [(20_000 + i, "the same text again") for i in range(6000)]
    got = sharding.shard(spark.createDataFrame(rows, "doc_id long, text string"), 8).collect()
    shards, sizes = defaultdict(set), Counter()
    for r in got:
        shards[r["doc_id"] // 2 if r["doc_id"] < 20_000 else "frequent"].add(r["shard"])
        sizes[r["shard"]] += r["size"]
    assert len(got) == len(rows) and len(shards.pop("frequent")) > 2
    assert all(len(s) == 1 for s in shards.values())
    assert max(sizes.values()) - min(sizes.values()) < 0.03 * sum(sizes.values()) / 8


def test_empty_texts_are_spread_over_shards(spark):
    rows = [(i, "" if i % 2 else f"{i} " * 30) for i in range(12_000)]
    got = sharding.shard(spark.createDataFrame(rows, "doc_id long, text string"), 8).collect()
    empty, sizes = Counter(r["shard"] for r in got if r["size"] == 1), Counter()
    for r in got:
        sizes[r["shard"]] += r["size"]
    assert len(got) == len(rows) and sorted(empty) == list(range(8)) and max(empty.values()) < 2 * min(empty.values())
    assert max(sizes.values()) - min(sizes.values()) < 0.03 * sum(sizes.values()) / 8


def test_weights_meet_their_target():
    tokens = {"big": 8000, "mid": 1500, "small": 500, "none": 0}
    limited = mixing.weigh(tokens, most_repeats=2.0)
    assert max(limited.passes.values()) == pytest.approx(2) and min(limited.passes.values()) == pytest.approx(1)
    balanced = mixing.weigh(tokens, entropy=1.4)
    assert -sum(w * math.log2(w) for w in balanced.weights.values()) == pytest.approx(1.4)
    assert mixing.weigh({}, most_repeats=2.0).weights == {}
    with pytest.raises(ValueError):
        mixing.weigh(tokens)


def test_blocks_hold_the_target_weights(spark):
    rows = [(i, "big" if i % 10 else None, "w " * 20) for i in range(4000)] + [(9999, "big", None)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").withColumn("draw", F.lit(1))
    mixed, sources, draw = mixing.mix(docs, most_repeats=2.5, blocks=4)
    weights = {r["source"]: r["weight"] for r in sources.collect()}
    got = mixed.groupBy(F.coalesce("source", F.lit("")).alias("source"), f"{draw}.block").agg(F.sum(f"{draw}.tokens").alias("n")).collect()
    total = Counter()
    for r in got:
        total[r["block"]] += r["n"]
    assert len(total) == 4
    for r in got:
        assert r["n"] / total[r["block"]] == pytest.approx(weights[r["source"]], abs=0.05)
    assert mixed.select("doc_id").distinct().count() == len(rows)
    assert mixing.mix(docs.limit(0))[0].count() == 0


def test_urls_are_taken_apart(spark):
    urls = {
        "https://WWW.Example.com/a/b?x#y": ("www.example.com", "/a/b"), "http://h?q=/p": ("h", ""), "h.org/x": ("", ""),
        "x://a#/b": ("a", ""), "http://a/b://c/d": ("a", "/b://c/d"), None: ("", ""), "": ("", ""),
    }
    table = spark.createDataFrame([(u,) for u in urls], "url string")
    got = table.select(url_filter.host_of(F.col("url")), url_filter.path_of(F.col("url"))).collect()
    assert [tuple(r) for r in got] == list(urls.values())


def test_rules_and_reputation_decide(spark):
    outcomes = [("bad.site.org", True)] * 40 + [("good.site.org", False)] * 40 + [(f"h{i}.fine.com", False) for i in range(30)] + [("new.org", None)]
    rules = [url_filter.Rule("com", "/", "block"), url_filter.Rule("fine.com", "/ok/", "allow")]
    urls = ["http://bad.site.org/", "http://good.site.org/", "http://x.fine.com/ok/1", "http://x.fine.com/no", "http://xfine.com/ok/", "http://never.net", None]
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "page_id long, url string").withColumn("judgement", F.lit(0))
    table = spark.createDataFrame(outcomes, "host string, bad boolean")
    out, name = url_filter.judge(pages, table, rules)
    got = [(r[name]["rule"], r[name]["verdict"]) for r in out.orderBy("page_id").collect()]
    assert got == [(None, "block"), (None, "allow"), ("fine.com/ok/", "allow"), ("com/", "block"), ("com/", "block"), (None, "allow"), (None, "allow")]
    unlabelled, name = url_filter.judge(pages, table.limit(0), [])
    assert {r[name]["verdict"] for r in unlabelled.collect()} == {"allow"}


def test_reputations_equal_posteriors_computed_by_hand(spark):
    counts = {"a.one.co.uk": (9, 10), "b.one.co.uk": (1, 12), "two.co.uk": (0, 30), "x.three.com": (20, 25), "four.com": (2, 40), "five.city.kawasaki.jp": (3, 4)}
    rows = [(host, i < bad) for host, (bad, n) in counts.items() for i in range(n)]
    suffixes = ["co.uk", "city.kawasaki.jp"]
    got = {(r["level"], r["name"]): r for r in url_filter.reputations(spark.createDataFrame(rows, "host string, bad boolean"), 2.0, suffixes).collect()}

    parts = {"a.one.co.uk": ("one.co.uk", "co.uk"), "b.one.co.uk": ("one.co.uk", "co.uk"), "two.co.uk": ("two.co.uk", "co.uk"), "x.three.com": ("three.com", "com"), "four.com": ("four.com", "com"), "five.city.kawasaki.jp": ("five.city.kawasaki.jp", "city.kawasaki.jp")}
    means = {"": (sum(b for b, _ in counts.values()) + 1) / (sum(n for _, n in counts.values()) + 2)}
    for level, name_of, above_of in (("suffix", lambda h: parts[h][1], lambda h: ""), ("domain", lambda h: parts[h][0], lambda h: parts[h][1]), ("host", lambda h: h, lambda h: parts[h][0])):
        groups = defaultdict(lambda: [0, 0, 0.0])
        for host, (bad, n) in counts.items():
            group = groups[name_of(host)]
            group[0], group[1], group[2] = group[0] + bad, group[1] + n, means[above_of(host)]
        noise = sum(p * (1 - p) for _, _, p in groups.values())
        seen = sum((b - n * p) ** 2 / n for b, n, p in groups.values())
        rho = min(max((seen - noise) / sum((n - 1) * p * (1 - p) for _, n, p in groups.values()), 0.001), 0.5)
        strength, means = 1 / rho - 1, {}
        for name, (bad, n, p) in groups.items():
            mean = means[name] = (bad + strength * p) / (n + strength)
            bound = max(mean - 2 * math.sqrt(mean * (1 - mean) / (n + strength + 1)), 0)
            assert (got[level, name]["bad_share"], got[level, name]["lower_bound"]) == (pytest.approx(mean), pytest.approx(bound))


def test_pages_without_text_take_no_label(spark):
    # Pages and labels made up for the test.
    docs = spark.createDataFrame([(1, None), (2, " "), (3, "Fish &  chips")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 0, 1), (2, 0, 1), (3, 0, 0)], "doc_id long, quality int, toxic int")
    pages = spark.createDataFrame([("http://a/", None), ("http://b/", ""), ("http://c/", "<article><h1>T</h1><p>Fish &amp; chips</p></article>")], "url string, html string")
    assert [tuple(r) for r in queries.page_outcomes(pages, docs, labels).collect()] == [("c", True)]


def test_licence_notices_are_found(spark):
    draw = random.Random(4)
    line = lambda: " ".join("".join(draw.choices("abcdefg", k=5)) for _ in range(12)) + " the work is under the"
    rows = [(i, "\n".join(line() for _ in range(4))) for i in range(150)]
    rows += [(500, line() + "\nReleased under the MIT License."), (501, "Licensed under the Apache License, Version 2.0."), (502, None), (503, "")]
    rows += [(504, "They renewed the driving license under the old version of the rules of the road."), (501, rows[-3][1])]
    got = licences.scan(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"], r["paragraph"], r["licence"]) for r in got) == [(500, 1, "MIT"), (501, 0, "Apache-2.0")]


def test_usual_wordings_of_licences_are_found(spark):
    # Files made up for the test, with the usual licence notices.
    draw = random.Random(4)
    line = lambda: " ".join("".join(draw.choices("abcdefg", k=5)) for _ in range(12)) + " the use of this software and the"
    wrapped = lambda words, n=9: "\n".join(" * " + " ".join(words.split()[i : i + n]) for i in range(0, len(words.split()), n))
    files = {
        600: ("MIT", 0, line() + "\n" + wrapped(TEXTS["MIT"][0]) + "\n\n" + line()),
        601: ("BSD", 0, wrapped(TEXTS["BSD"][0]) + "\n" + line()),
        602: ("ISC", 2, "code\n\n" + wrapped(TEXTS["ISC"][0])),
        603: ("GPL-3.0", 0, wrapped(TEXTS["GPL-3.0"][0])),
        604: ("AGPL-3.0", 0, wrapped(TEXTS["AGPL-3.0"][0])),
        605: ("MIT", 0, "// SPDX-License-Identifier: MIT\n" + line()),
        606: ("Apache-2.0", 0, "# SPDX-License-Identifier: Apache-2.0"),
        607: ("MIT", 0, "The MIT License (MIT)\n\nCopyright (c) the authors"),
        608: ("MPL-2.0", 0, wrapped(TEXTS["MPL-2.0"][0])),
        609: ("CC0-1.0", 0, "SPDX-License-Identifier: CC0-1.0"),
        610: ("GPL-2.0", 0, wrapped(TEXTS["GPL-2.0"][1])),
        611: ("LGPL-3.0", 0, "GNU LESSER GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007"),
    }
    rows = [(i, "\n".join(line() for _ in range(4))) for i in range(150)] + [(i, text) for i, (_, _, text) in files.items()]
    got = licences.scan(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"], r["licence"], r["paragraph"]) for r in got) == [(i, *expected[:2]) for i, expected in files.items()]


def test_notices_inside_long_lines_are_found_and_hide_no_others(spark):
    draw = random.Random(6)
    line = lambda: " ".join("".join(draw.choices("abcdefg", k=5)) for _ in range(12))
    rows = [(i, f"{line()}\n{line()}. Released under the MIT License. {line()}" if i % 5 == 0 else line()) for i in range(200)]
    rows += [(500, "Released under the MIT License."), (501, "Licensed under the Apache License, Version 2.0.")]
    got = licences.scan(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    expected = [(i, 1, "MIT") for i in range(0, 200, 5)] + [(500, 0, "MIT"), (501, 0, "Apache-2.0")]
    assert sorted((r["doc_id"], r["paragraph"], r["licence"]) for r in got) == expected


def test_neighbours_have_high_recall(spark):
    rng = np.random.default_rng(1)
    vectors = rng.standard_normal((3000, 16)).astype(np.float32)
    vectors[100:200] = vectors[7]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(5000, None), (5001, [0.0] * 16), (5002, [float("nan")] * 16), (5003, [None] * 16), (5020, [1.0, 2.0]), rows[3]]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    got = neighbours.search(neighbours.build(table), table.where("vec_id % 20 = 0"), k=20).collect()
    found, exact, hits = defaultdict(list), vectors.astype(float), 0
    for r in sorted(got, key=lambda r: (r["query_id"], r["rank"])):
        found[r["query_id"]].append(r["vec_id"])
        assert r["score"] == pytest.approx(exact[r["query_id"]] @ exact[r["vec_id"]])
    assert sorted(found) == list(range(0, 3000, 20)) and all(len(f) == 20 for f in found.values())
    for q, ids in found.items():
        scores = np.round(exact @ exact[q], 9)
        scores[q] = -np.inf
        hits += len(set(ids) & set(np.lexsort((np.arange(3000), -scores))[:20].tolist()))
    assert hits / (20 * len(found)) >= 0.9


def test_few_vectors_give_all_candidates(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [0.0, -1.0])], "vec_id long, embedding array<float>")
    got = neighbours.search(neighbours.build(table), table.where("vec_id = 0")).collect()
    assert [(r["rank"], r["vec_id"], r["score"]) for r in got] == [(1, 1, 1.0), (2, 2, 0.0)]
    assert neighbours.search(neighbours.build(table.limit(0)), table).count() == 0


def test_every_ordinary_line_counts_for_the_licence_classifier(spark):
    docs = spark.sql("select id doc_id, 'made up line ' || id || '\\nLicensed under the MIT License\\n\\nof the other kind here' text from range(9000)")
    notice = licences.notices(spark)
    pairs = sorted({p for r in notice.collect() for p in r["pairs"]})
    ordinary = licences._ordinary(docs, "doc_id", "text", pairs, licences._marks(notice, 0.7), 0.7).collect()
    assert sum(r["count"] for r in ordinary) == 2 * 9000
    assert {r["aside"] for r in ordinary} == {True, False}
    scored = spark.createDataFrame([(0.9, 2), (0.5, 3), (0.1, 5)], "probability double, count long")
    assert [licences._reached_by(scored, n) for n in (1, 2, 3, 5, 6, 10, 11)] == [0.9, 0.9, 0.5, 0.5, 0.1, 0.1, 0.1]
    assert licences._reached_by(scored.limit(0), 1) is None
