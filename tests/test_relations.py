"""Keys, correlations, spellings and the data dictionary against plain Python, on tables made up for the tests."""

import math
import random
import unicodedata
from collections import Counter
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from tabprofile.plans import correlations, data_dictionary, spellings


def _keys(rows, names):
    rows = set(rows)
    found = []
    for size in range(len(names) + 1):
        for columns in combinations(range(len(names)), size):
            if not any(set(k) <= set(columns) for k in found) and len({tuple(r[i] for i in columns) for r in rows}) == len(rows):
                found.append(columns)
    return {tuple(names[i] for i in k) for k in found}


def test_correlations_are_those_of_mean_ranks(spark):
    draw = random.Random(4)
    rows = []
    for _ in range(500):
        a = draw.gauss(0, 1)
        rows.append((a if draw.random() < 0.8 else float("nan"), draw.choice([None, round(a), 3]), draw.choice([a * a, math.inf, -math.inf, -0.0, 0.0]), 7, None, "x"))
    names = ["a", "b", "c", "same", "none"]
    table = spark.createDataFrame(rows + rows[:50], "a double, b int, c double, same long, none double, text string")
    got = {(r["name"], r["other_name"]): (r["row_count"], r["correlation"]) for r in correlations.rank_correlations(table).collect()}
    frame = pd.DataFrame([r[:5] for r in rows + rows[:50]], columns=names, dtype=float)
    assert len(got) == 10
    for a, b in combinations(names, 2):
        both = frame[[a, b]].dropna()
        ranks = both.rank()
        count, correlation = got[a, b]
        assert count == len(both)
        if both[a].nunique() < 2 or both[b].nunique() < 2:
            assert correlation is None
        else:
            assert correlation == pytest.approx(np.corrcoef(ranks[a], ranks[b])[0, 1], abs=1e-12)


def test_ranks_of_a_row_may_come_in_several_batches():
    draw = np.random.default_rng(2)
    ranks = draw.normal(size=(40, 3, 3))
    cells = [(row, column) for row in range(40) for column in range(3) if (row + column) % 4]
    rows, columns = np.array(cells).T
    table = pa.table({"row": rows, "column": columns, "ranks": [ranks[c].tolist() for c in cells]})
    for size in (1, 7, 1000):
        (got,) = correlations._products(3)(table.to_batches(max_chunksize=size))
        for i, (a, b) in enumerate(combinations(range(3), 2)):
            both = [r for r in range(40) if (r, a) in cells and (r, b) in cells]
            assert got["n"][i].as_py() == len(both)
            assert got["xy"][i].as_py() == pytest.approx(sum(ranks[r, a, b] * ranks[r, b, a] for r in both))


def test_correlations_gather_no_list_for_each_row(spark):
    table = spark.createDataFrame([(1, 2.0), (2, 1.0), (3, None)], "a int, b double")
    assert "collect_list" not in correlations.rank_correlations(table)._jdf.queryExecution().optimizedPlan().toString()


def test_correlations_need_rows_and_numbers(spark):
    empty = spark.createDataFrame([], "a int, b double")
    assert [tuple(r) for r in correlations.rank_correlations(empty).collect()] == [("a", "b", 0, None)]
    assert correlations.rank_correlations(empty.select("a")).count() == 0


def test_spellings_of_one_text(spark):
    e = "É"
    names = ["Anna", "anna", "anna", " ANNA　", "Bob", e, unicodedata.normalize("NFD", e), e.lower(), "E", "a  b", "a b", "a\x1cb", "", "  ", None, "İ", "i̇", "ΟΔΟΣ", "οδος"]
    tags = [["x", "X", "x"], None, ["anna", None], ["X"], []] + [None] * (len(names) - 5)
    table = spark.createDataFrame([(n, t, i) for i, (n, t) in enumerate(zip(names, tags))], "name string, tags array<string>, i int")
    got = {(r["name"], r["value"]): (r["occurrences"], r["main_spelling"]) for r in spellings.spelling_variants(table).collect()}
    count = Counter(names)
    groups = [["Anna", "anna", " ANNA　"], [e, unicodedata.normalize("NFD", e), e.lower()], ["a  b", "a b"], ["", "  "], ["İ", "i̇"], ["ΟΔΟΣ", "οδος"]]
    want = {("name", v): (count[v], min(g, key=lambda v: (-count[v], v))) for g in groups for v in g}
    if "οδοσ" == "ΟΔΟΣ".lower():
        want = {k: v for k, v in want.items() if k[1] not in groups[-1]}
    assert got == want | {("tags", "x"): (2, "X"), ("tags", "X"): (2, "X")}
    assert spellings.spelling_variants(table.select("i")).count() == 0


def test_dictionary_adds_up_catalogued_files(spark):
    contents = {"f1": b"id,a\n1,x\n2,\n2,NA\n", "f2": b"id,A\n007,x\n7,y\n", "f3": b"id\n", "broken": b'id\n"', "unlisted": b"id\n9\n"}
    files = spark.createDataFrame(list(contents.items()), "stored_filename string, content binary")
    catalog = spark.createDataFrame([("f1",), ("f1",), ("f2",), ("f3",), ("broken",), (None,), ("gone",)], "stored_filename string")
    got = {tuple(r[:2]) + (tuple(r[2]),) + tuple(r[3:]) for r in data_dictionary.column_dictionary(catalog, files).collect()}
    assert got == {("id", 3, ("int64", "object"), 5, 0, 0.0, 4), ("a", 1, ("object",), 3, 2, 66.67, 1), ("A", 1, ("object",), 2, 0, 0.0, 2)}
