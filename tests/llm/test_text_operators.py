"""Corpus operators against plain Python on small, odd tables made up for the tests."""

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tabprofile.llm import language_id, line_dedup, pieces, quality_rules, simhash
from tabprofile.llm.components import connected_components

WORDS = re.compile(r"[^\x20\x09-\x0d]+")
ODD = [None, "", " \n\t ", "one", "one two", "a b c a b c a", "x\nx\n\nx y\nx", "é#| $5 é", "same line\n" * 40, "w " * 3000]


def _docs(spark, texts):
    return spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")


def _sentences(letters, n, seed):
    draw = random.Random(seed)
    return [" ".join("".join(draw.choices(letters, k=draw.randint(2, 7))) for _ in range(30)) for _ in range(n)]


def test_languages_are_told_apart(spark):
    rows = [(i, t, "aa") for i, t in enumerate(_sentences("abcde", 60, 1))] + [(100 + i, t, "zz") for i, t in enumerate(_sentences("vwxyzc", 60, 2))]
    table = spark.createDataFrame([*rows, (900, None, "aa"), (901, "abc", None), (1, rows[1][1], "aa")], "doc_id long, text string, lang string")
    model = language_id.train(table)
    tests = _docs(spark, _sentences("abcde", 20, 3) + _sentences("vwxyzc", 20, 4) + [None, "", "12 !?"]).withColumn("language", F.lit(1))
    found, name = language_id.identify(tests, model)
    got = [r[name] for r in found.orderBy("doc_id").collect()]
    assert name != "language" and [g["lang"] for g in got] == ["aa"] * 20 + ["zz"] * 20 + ["und"] * 3
    assert all(0 <= g["score"] <= 1 for g in got)


def test_code_lengths_are_those_of_a_probability_distribution():
    import pandas as pd

    grams = pd.DataFrame({"lang": "aa", "gram": [int.from_bytes(b, "big") for b in (b"abc", b"bca", b"cab", b"abd")], "n": [5, 4, 3, 1]})
    model = language_id.compile_model(grams, order=2)
    for context in (b"ab", b"zb", b"zz"):
        total = 0.0
        for b in range(256):
            both = language_id.code_length(model, context + bytes([b])) - language_id.code_length(model, context)
            total += 2.0 ** -both[0]
        assert total == pytest.approx(1, abs=1e-4)


def test_untrained_model_knows_no_language(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, lang string")
    found, name = language_id.identify(_docs(spark, ["text"]), language_id.train(empty))
    assert found.first()[name]["lang"] == "und"


def test_boilerplate_lines_go(spark):
    pages = [(i, "s", f"Menu\nown line {i}\n\nmore {i}") for i in range(20)]
    pages += [(50 + i, "s", "copied one\ncopied two\ncopied three") for i in range(8)]
    pages += [(90, "t", "Menu\nonly here"), (91, None, None), (92, None, ""), (93, "s", "Menu")]
    table = spark.createDataFrame(pages, "doc_id long, source string, text string").withColumn("site_lines", F.lit(0))
    out, dropped = line_dedup.drop_boilerplate(table, ratio=0.2, min_pages=5)
    got = {r["doc_id"]: (r["text"], r[dropped]) for r in out.collect()}
    assert got[3] == ("own line 3\n\nmore 3", 1)
    assert got[50] == ("copied one\ncopied two\ncopied three", 0)  # a copied page, not a menu
    assert got[90] == ("Menu\nonly here", 0) and got[91] == (None, 0) and got[92] == ("", 0) and got[93] == ("", 1)
    assert out.columns[:4] == table.columns


def test_boilerplate_goes_from_pages_that_are_mostly_boilerplate(spark):
    pages = [(i, "s", f"Menu\nown line {i}\nmore {i}\n Footer ") for i in range(20)]
    pages += [(30, "s", "Menu\nthe only own line\nFooter"), (31, "s", "Menu\nFooter")]
    pages += [(50 + i, "s", "Menu\ncopied one\ncopied two") for i in range(8)]
    out, dropped = line_dedup.drop_boilerplate(spark.createDataFrame(pages, "doc_id long, source string, text string"), ratio=0.2)
    got = {r["doc_id"]: (r["text"], r[dropped]) for r in out.collect()}
    assert got[3] == ("own line 3\nmore 3", 2) and got[30] == ("the only own line", 2) and got[31] == ("", 2)
    assert got[50] == ("copied one\ncopied two", 1)


def _plain_fingerprint(text):
    words = WORDS.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    runs = [words[i : i + 3] for i in range(len(words) - 2)] or ([words] if words else [])
    hashes = [xxhash.xxh64_intdigest(" ".join(r).encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_follow_their_definition(spark):
    texts = [*ODD, "ÉCOLE Abc ABC", *_sentences("abcdef", 5, 7)]
    got = [r[0] for r in _docs(spark, texts).orderBy("doc_id").select(simhash.fingerprints(F.col("text"))).collect()]
    assert [g % 2**64 for g in got] == [_plain_fingerprint(t) for t in texts]


@pytest.mark.parametrize("paired", [32, 1])
def test_groups_equal_brute_force(spark, monkeypatch, paired):
    monkeypatch.setattr(simhash, "PAIRED", paired)
    draw = random.Random(5)
    prints = []
    for _ in range(15):
        base = draw.getrandbits(64)
        for _ in range(8):
            prints.append(base)
            base ^= 1 << draw.randrange(64) | 1 << draw.randrange(64) if draw.random() < 0.7 else 7 << draw.randrange(60)
    prints += [0, 0, 1, 2**63, prints[0]]
    group = list(range(len(prints)))
    for i in range(len(prints)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 2:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    signed = lambda x: x - 2**64 if x >= 2**63 else x
    table = spark.createDataFrame([(i, signed(p)) for i, p in enumerate(prints)], "key long, print long")
    got = table.join(simhash.grouped(table), "print").select("key", "component_id").collect()
    assert dict(map(tuple, got)) == dict(enumerate(group))


def test_long_chains_are_one_component(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (101, 100), (5, 5)], "a long, b long")
    got = {r["node"]: r["root"] for r in connected_components(edges).collect()}
    assert got == {i: 0 for i in range(1, 61)} | {101: 100}
    assert connected_components(edges.limit(0)).count() == 0


def test_one_document_of_each_group_stays(spark):
    long = " ".join(_sentences("abcdefgh", 20, 3))
    rows = [(3, long), (1, long + " end"), (2, "other words entirely in here"), (2, "other words entirely in here"), (None, ""), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("group", F.lit("mine"))
    kept = simhash.drop_near_duplicates(docs)
    assert sorted((r["doc_id"] or 0) for r in kept.collect()) == [0, 1, 2] and kept.columns == docs.columns


def test_statistics_equal_brute_force(spark):
    texts = [*ODD, " ".join(random.Random(1).choices("abc", k=300)), "UP Down.\nUP Down.\nlast"]
    got = quality_rules.text_statistics(_docs(spark, texts)).orderBy("doc_id").collect()
    for text, row in zip(texts, got):
        words = WORDS.findall(text or "")
        windows = Counter(zip(words, words[1:], words[2:]))
        inside = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
        lines = [x for x in (text or "").split("\n") if WORDS.search(x)]
        assert (row["n_words"], row["word_chars"], row["n_repeat_words"], row["n_dup_lines"]) == (
            len(words), sum(map(len, words)), len(inside), len(lines) - len(set(lines)))
        assert row["n_symbols"] == len(re.findall(r"[#*$%&|<>]", text or ""))


def test_rules_are_learned_from_labels(spark):
    draw = random.Random(2)
    texts = [" ".join(("##" if i % 4 == 0 else "") + "".join(draw.choices("abcdef", k=5)) for _ in range(60)) for i in range(400)]
    known = quality_rules.text_statistics(_docs(spark, texts)).withColumn("bad", F.col("doc_id") % 4 == 0)
    rules = quality_rules.learn(known, "bad", "doc_id")
    judged = known.select("bad", quality_rules.first_match(rules).isNotNull().alias("found"))
    assert rules and judged.where("bad <> found").count() == 0
    assert quality_rules.learn(known.withColumn("bad", F.lit(None).cast("boolean")), "bad", "doc_id") == []
    assert quality_rules.learn(known.withColumn("bad", F.lit(False)), "bad", "doc_id") == []


def test_pieces_spell_their_text_and_are_reproducible(spark):
    vocabulary = pieces.load_vocabulary()
    texts = [*ODD, "Hello  world ▁ 漢字 🙂\x00\r\n", "a" * 1000, " " * 700 + "\n", *_sentences("abcdefghij", 30, 9)]
    coded = lambda n: _docs(spark, texts).repartition(n).select("doc_id", "text", pieces.encode(F.col("text"), F.col("doc_id"), vocabulary).alias("ids"))
    rows = coded(3).withColumn("back", pieces.decode(F.col("ids"), vocabulary)).orderBy("doc_id").collect()
    assert [r["back"] for r in rows] == texts
    assert {r["doc_id"]: r["ids"] for r in rows} == {r["doc_id"]: r["ids"] for r in coded(1).collect()}


def test_segmentations_are_drawn_by_their_probability():
    table = {" ": (0, 0.1), "a": (1, 0.2), "b": (2, 0.3), " a": (3, 0.3), "ab": (4, 0.1)}
    lattices = pieces.Lattices(pieces.Vocabulary(table, list(range(256)), []))
    out, offsets = pieces.sample(lattices, ["ab"] * 40_000, np.arange(40_000))
    drawn = Counter(tuple(out[a:b].tolist()) for a, b in zip(offsets, offsets[1:]))
    weights = {(0, 1, 2): 0.1 * 0.2 * 0.3, (3, 2): 0.3 * 0.3, (0, 4): 0.1 * 0.1}
    for cut, weight in weights.items():
        assert drawn[cut] / 40_000 == pytest.approx(weight / sum(weights.values()), abs=0.01)


def test_long_words_are_sampled_as_a_whole():
    table = {"a": (300, 0.2), "b": (301, 0.3), "ab": (302, 0.1), "ba": (303, 0.05), " ": (304, 0.2), "bab": (305, 0.02)}
    lattices = pieces.Lattices(pieces.Vocabulary(table, list(range(256)), []))
    word = " " + "ab" * 40
    # Chance of each place to end a piece, from all ways to get there and on from there.
    n, chance = len(word), {k: c for k, (_, c) in table.items()}
    before, after = [1.0] + [0.0] * n, [0.0] * n + [1.0]
    for i in range(1, n + 1):
        before[i] = sum(before[i - k] * chance.get(word[i - k : i], 0) for k in (1, 2, 3) if k <= i)
    for i in reversed(range(n)):
        after[i] = sum(after[i + k] * chance.get(word[i : i + k], 0) for k in (1, 2, 3) if i + k <= n)
    want = np.array([before[i] * after[i] / before[n] for i in range(n + 1)])
    rounds, found = 4000, np.zeros(n + 1)
    out, offsets = pieces.sample(lattices, ["ab" * 40] * rounds, np.arange(rounds))
    length = {i: len(k) for k, (i, _) in table.items()}
    for low, high in zip(offsets, offsets[1:]):
        ends = np.cumsum([length[i] for i in out[low:high]])
        assert ends[-1] == n
        found[ends] += 1
    assert np.abs(found[1:] / rounds - want[1:]).max() < 0.04


def test_words_of_any_length_stay_lossless(spark):
    vocabulary = pieces.load_vocabulary()
    texts = ["x" * 100_000, " " * 3000, " " * 70 + "word" * 30 + "\n" + " " * 60, "漢字かな" * 500, "\U0001f600é" * 40, "a " + "b" * 48 + " " + "c" * 49]
    coded = _docs(spark, texts).select("text", pieces.encode(F.col("text"), F.col("doc_id"), vocabulary).alias("ids"))
    assert all(r["text"] == r["back"] for r in coded.withColumn("back", pieces.decode(F.col("ids"), vocabulary)).collect())


def test_room_for_more_words_takes_no_memory_yet():
    lattices = pieces.Lattices(pieces.load_vocabulary())
    lattices.find([" one", " two"])
    resident = lambda: int(open("/proc/self/statm").read().split()[1]) * os.sysconf("SC_PAGE_SIZE")
    before, known = resident(), lattices.until[: lattices.nodes].copy()
    larger = lattices._with_room(lattices.until, 3_000_000)
    assert larger.nbytes > 100_000_000 and resident() - before < 20_000_000
    assert (larger[: lattices.nodes] == known).all()
