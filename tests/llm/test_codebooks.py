"""Vector compression against plain k-means on small tables made up for the tests."""

import math

import numpy as np
import pytest

from tabprofile.llm import codebooks

SCHEMA = "vec_id long, embedding array<float>, quantised string"


def _plain(vectors, parts, entries, rounds, scale):
    """K-means as stated, comparing everything with everything."""
    whole = [[math.floor(x * scale) for x in v] for v in vectors]
    width = len(whole[0]) // parts
    cut = [[tuple(v[p * width : (p + 1) * width]) for v in whole] for p in range(parts)]
    codes, errors, books = [[] for _ in whole], [0] * len(whole), []
    far = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    for own in cut:
        book = own[:entries]
        for turn in range(rounds + 1):
            near = [min(range(len(book)), key=lambda i: (far(v, book[i]), i)) for v in own]
            if turn == rounds:
                break
            for i in range(len(book)):
                mine = [v for v, n in zip(own, near) if n == i]
                if mine:
                    book[i] = tuple(sum(c) // len(mine) for c in zip(*mine))
        books.append(book)
        for i, (v, n) in enumerate(zip(own, near)):
            codes[i].append(n)
            errors[i] += far(v, book[n])
    return codes, errors, books


@pytest.mark.parametrize("spread", [0.02, 2000.0])
def test_codes_are_those_of_plain_k_means(spark, spread):
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(12, 8))
    vectors = (centres[draw.integers(0, 12, 300)] * spread + draw.normal(size=(300, 8)) * spread / 9).astype(np.float32)
    vectors[200:230] = vectors[17]
    table = spark.createDataFrame([(i * 3, v.tolist(), "x") for i, v in enumerate(vectors)], SCHEMA).repartition(5)
    coded, learned, place = codebooks.compress(table, parts=2, entries=70, rounds=4)
    codes, errors, books = _plain(vectors.astype(float).tolist(), 2, 70, 4, 1024)
    got = {r["vec_id"]: (list(r[place]["code"]), r[place]["error"]) for r in coded.collect()}
    assert got == {i * 3: (c, e) for i, (c, e) in enumerate(zip(codes, errors))}
    assert learned.entries.tolist() == [[list(e) for e in b] for b in books]
    assert place != "quantised" and set(coded.columns) == {*table.columns, place}


def test_bounds_spare_scans_and_change_nothing():
    draw = np.random.default_rng(5)
    centres = draw.integers(-900, 900, (256, 16))
    parts = centres[draw.integers(0, 256, 4000)] + draw.integers(-40, 40, (4000, 16))
    history, known, scanned = [parts[:256]], None, []
    for _ in range(5):
        known, far, pairs = codebooks.assign(parts, history, known)
        exact = ((parts[:, None, :] - history[-1][None]) ** 2).sum(2)
        assert (known.code == exact.argmin(1)).all() and (far == exact.min(1)).all()
        scanned.append(pairs)
        books = history[-1].copy()
        for i in np.unique(known.code):
            books[i] = parts[known.code == i].sum(0) // (known.code == i).sum()
        history.append(books)
    assert scanned[0] == 4000 * 8 and scanned[-1] < scanned[0] / 2


def test_unusable_vectors_are_left_out(spark):
    good = [(5, [0.5, -0.25, 1.0], None), (None, [0.5, 0.0, 0.0], None), (5, [0.5, -0.25, 1.0], "again")]
    odd = [None, [], [None, 1.0, 1.0], [float("nan"), 1.0, 1.0], [float("inf"), 1.0, 1.0], [1e30, 1.0, 1.0], [1.0]]
    table = spark.createDataFrame(good + [(9, v, None) for v in odd], SCHEMA)
    coded, learned, place = codebooks.compress(table, parts=2)
    assert sorted((r["vec_id"] or -1, r["quantised"] or "", r[place]["error"]) for r in coded.collect()) == [(-1, "", 0), (5, "", 0), (5, "again", 0)]
    assert learned.entries.shape == (2, 3, 2)
    assert learned.decode(coded.where("vec_id is null").first()[place]["code"]).tolist() == [0.5, 0.0, 0.0, 0.0]


def test_no_vectors_no_codes(spark):
    coded, learned, place = codebooks.compress(spark.createDataFrame([(1, None, "x")], SCHEMA))
    assert learned is None and coded.count() == 0 and place in coded.columns
