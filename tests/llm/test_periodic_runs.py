"""Runs of repeated words against a search through all stretches, on texts made up for the tests."""

import random

import pytest

from tabprofile.llm import periodic_runs


def _plain(words, shortest):
    """Try every period: stretches in which words that far apart are equal."""
    runs = {}
    for q in range(1, len(words) // 2 + 1):
        start = 0
        while start + q < len(words):
            end = start
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            length = end + q - start
            if end > start and length >= max(2 * q, shortest):
                runs.setdefault((start, length), q)
            start = end + 1
    return sorted(((s, n, q) for (s, n), q in runs.items()), key=lambda r: (r[0], r[2]))


@pytest.mark.parametrize("shortest", [2, 5, 12])
def test_all_runs_are_found(shortest):
    draw = random.Random(shortest)
    for _ in range(1500):
        letters = "abcdefgh"[: draw.randint(1, 8)]
        words = []
        while len(words) < draw.randint(0, 90):
            phrase = draw.choices(letters, k=draw.randint(1, 12))
            words += phrase * draw.choice([1, 1, 2, 3, 5])
        assert periodic_runs.runs_of(words, shortest) == _plain(words, shortest), words


def test_texts_keep_one_period_of_every_run(spark):
    chorus = "la li lu le lo".split()
    texts = {
        1: " ".join(["start", *chorus * 3, "end"]),
        2: "one\t two\n three",
        3: None,
        4: " \n ",
        5: "é " * 40 + "x" * 100_000,
        6: "la la la",
    }
    docs = spark.createDataFrame([(i, t, "mine") for i, t in texts.items()] * 2, "doc_id long, text string, repetition string")
    found, name = periodic_runs.find_runs(docs)
    got = {r["doc_id"]: ([tuple(x) for x in r[name]["runs"]], r[name]["collapsed"]) for r in found.collect()}
    assert found.count() == 12 and found.first()["repetition"] == "mine"
    assert got[1] == ([(1, 15, 5)], "start la li lu le lo end")
    assert got[2] == ([], "one two three") and got[3] == got[4] == ([], "")
    assert got[5] == ([(0, 40, 1)], "é " + "x" * 100_000)
    assert got[6] == ([], "la la la")
    assert periodic_runs.find_runs(docs.limit(0))[0].count() == 0


def test_one_word_repeated_very_often():
    words = ["a"] * 100_000 + ["b"]
    assert periodic_runs.runs_of(words) == [(0, 100_000, 1)]
    assert periodic_runs.collapse(words, [(0, 100_000, 1)]) == ["a", "b"]
