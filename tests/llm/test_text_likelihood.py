"""Likelihoods of texts against a plain trie in Python, on texts made up for the tests."""

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tabprofile.llm import text_likelihood

END = 256


def _model(texts):
    """Counts after every word prefix and after the last two, one and no symbols."""
    whole, short = defaultdict(Counter), defaultdict(Counter)
    for text in texts:
        for word in [*(text or "").lower().encode().split(), b""]:
            symbols = [*word, END]
            for i, s in enumerate(symbols):
                whole[word[:i]][s] += 1
                near = ([END, END] + symbols)[i : i + 2]
                for k in range(3):
                    short[tuple(near[2 - k :])][s] += 1
    # Every occurrence taken out once: was its symbol new to a context like the one that is left?
    size = lambda counts: (sum(counts.values()).bit_length(), len(counts).bit_length())
    new, trials = Counter(), Counter()
    for counts in whole.values():
        for s, n in counts.items():
            left = Counter(counts)
            left[s] -= 1
            left = +left
            if left:
                new[size(left)] += n == 1
                trials[size(left)] += n
    return whole, short, lambda counts: (new[size(counts)] + 0.5) / (trials[size(counts)] + 1)


def _log10(model, word):
    whole, short, escape = model
    found, lost = 0.0, False
    symbols = [*word, END]
    for i, s in enumerate(symbols):
        near = ([END, END] + symbols)[i : i + 2]
        contexts = [] if lost else [whole[word[:i]]] if word[:i] in whole else []
        contexts += [short[tuple(near[2 - k :])] for k in (2, 1, 0)]
        lost = lost or not contexts[0][s]
        ruled_out = set()
        for counts in contexts:
            left = {c: n for c, n in counts.items() if c not in ruled_out}
            total = sum(left.values())
            share = escape(left) if counts is whole.get(word[:i]) else len(left) / (total + len(left)) if left else 1
            if s in left:
                found += math.log10(left[s] / total * (1 - share))
                break
            found += math.log10(share)
            ruled_out |= set(left)
        else:
            found -= math.log10(257 - len(ruled_out))
    return found


@pytest.mark.parametrize("frequent", [3, 400_000])
def test_scores_are_those_of_a_plain_trie(spark, monkeypatch, frequent):
    monkeypatch.setattr(text_likelihood, "FREQUENT", frequent)
    draw = random.Random(7)
    word = lambda: "".join(draw.choices(["th", "e", "an", "Na", "é", "b"], k=draw.randint(1, 4)))
    texts = [" ".join(word() for _ in range(draw.randint(0, 40))) for _ in range(60)]
    texts += [None, "", " \n", "x" * 5000, "x" * 4999 + "y", "the the\tTHE\nthe", texts[3], texts[3]]
    rows = [(i, t, None if i == 9 else i % 4 != 0, "mine") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, learn boolean, likelihood string")
    learned = [t for _, t, learn, _ in rows if learn]
    model = _model(learned)
    counts = Counter(w for t in learned for w in [*(t or "").lower().encode().split(), b""])
    total = sum(counts.values())
    scored, place = text_likelihood.score(docs, F.col("learn"))
    got = {r["doc_id"]: r[place] for r in scored.collect()}
    assert len(got) == len(rows) and scored.first()["likelihood"] == "mine"
    for i, text, _, _ in rows:
        words = [*(text or "").lower().encode().split(), b""]
        assert (got[i]["n_tokens"], got[i]["n_known"], got[i]["train_tokens"]) == (len(words), sum(w in counts for w in words), total)
        assert got[i]["base"] == pytest.approx(sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in words))
        assert got[i]["score"] == pytest.approx(sum(_log10(model, w) for w in words)), text


def test_likelihoods_after_a_context_add_up_to_one():
    import numpy as np

    grams = {(END, END, 97): 5, (END, 97, 98): 3, (97, 98, END): 2, (98, 97, END): 1}
    short = text_likelihood.ShortContexts(np.array([(a * 257 + b) * 257 + c for a, b, c in grams]), np.array([*grams.values()], float))
    for context in (END * 257 + END, 97 * 257 + 98, 5 * 257 + 5):
        assert sum(10 ** short.log10(context, s) for s in range(257)) == pytest.approx(1)


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "ab c"), (2, None)], "doc_id long, text string")
    scored, place = text_likelihood.score(docs, F.lit(False))
    got = {r["doc_id"]: r[place] for r in scored.collect()}
    assert got[1]["score"] == pytest.approx(-6 * math.log10(257)) and got[2]["score"] == pytest.approx(-math.log10(257))
    assert got[1]["train_tokens"] == got[1]["n_known"] == 0
    assert text_likelihood.score(docs.limit(0), F.lit(True))[0].count() == 0
