"""Changes over time against plain Python: stored profiles, versions of files, drift of columns.

All files and tables here are made up for the tests.
"""

import datetime as dt
import random
import re
from collections import Counter

import pytest

from tabprofile.plans import drift, profile_store, versions

FILES = "stored_filename string, modified_at timestamp, content binary"
RUNS = "profile_id long, stored_filename string, profiled_at timestamp"


def _day(n):
    return dt.datetime(2026, 1, 1) + dt.timedelta(days=n)


def test_only_new_and_changed_files_are_profiled(spark, tmp_path):
    rows = [("new", _day(5), b"a,b\n1,2\n1,2\n"), ("old", _day(5), b"a\n1\n"), ("same", _day(5), b"a\n1\n"), ("late", _day(5), b"a\n1\n"), ("bad", _day(5), b"\xff")]
    runs = [(1, "old", _day(4)), (2, "old", None), (9, "same", _day(5)), (3, "late", _day(1)), (2, "late", _day(7)), (4, "gone", _day(1)), (5, "bad", None)]
    files, path = spark.createDataFrame(rows, FILES), str(tmp_path / "profiles")
    due = profile_store.due_files(files, spark.createDataFrame(runs, RUNS))
    assert {(r[0], r[2]) for r in due.collect()} == {("new", "new"), ("old", "changed"), ("bad", "new")}
    first = {r["stored_filename"]: r for r in profile_store.refresh(files, due, path).collect()}
    assert (first["new"]["row_count"], first["new"]["duplicate_row_count"], first["old"]["row_count"]) == (2, 1, 1)
    assert first["bad"]["error"] == "CSV file must use UTF-8 encoding" and first["bad"]["row_count"] is None

    # A rerun finds everything done; had it parsed the files again, these contents would show.
    changed = files.selectExpr("stored_filename", "modified_at", "cast('x\n1\n2\n3\n4\n' as binary) content")
    assert {r["stored_filename"]: r for r in profile_store.refresh(changed, due, path).collect()} == first
    newer = changed.where("stored_filename = 'old'").selectExpr("stored_filename", "modified_at + interval 1 day modified_at", "content")
    again = profile_store.due_files(newer, spark.createDataFrame(runs, RUNS))
    assert [r["row_count"] for r in profile_store.refresh(newer, again, path).collect()] == [4]
    current = {r["stored_filename"]: r["row_count"] for r in profile_store.current_profiles(spark, path).collect()}
    assert current == {"new": 2, "old": 4, "bad": None}


def test_versions_are_compared_with_the_one_before(spark):
    files = {"f1": b"a,b,gone\n1,x,1\n", "f2": b"a,B,b\n1.5,x,\n2,,y\n", "broken": b'a\n"', "f3": b"a,B,b\n", "other": b"q\n1\n"}
    entries = [(4, "d", "f1"), (9, "d", "f2"), (7, "d", "broken"), (8, "d", None), (30_000, "d", "f3"), (30_001, "d", "f3"), (5, "D", "other"), (1, "e", "nowhere"), (2, "e", "f1")]
    table = spark.createDataFrame([(i, n, f, "text/csv", 1) for i, n, f in entries], "id long, original_filename string, stored_filename string, content_type string, size_bytes long")
    got = versions.version_changes(table, spark.createDataFrame([(n, _day(1), c) for n, c in files.items()], FILES)).collect()
    assert {tuple(r) for r in got} == {
        (9, "a", 4, "type_changed", "int64", "float64", 0.0, 0.0), (9, "b", 4, None, "object", "object", 0.0, 50.0),
        (9, "B", 4, "added", None, "object", None, 50.0), (9, "gone", 4, "removed", "int64", None, 0.0, None),
        (30_000, "a", 9, "type_changed", "float64", "object", 0.0, 0.0), (30_000, "b", 9, None, "object", "object", 50.0, 0.0),
        (30_000, "B", 9, None, "object", "object", 50.0, 0.0),
        *((30_001, c, 30_000, None, "object", "object", 0.0, 0.0) for c in "abB"),
    }


def _distance(kind, now, before):
    if not now or not before:
        return None
    share = lambda values, test: sum(map(test, values)) / len(values)
    both = {*now, *before}
    if kind == "number":
        return max(abs(share(now, lambda v: v <= x) - share(before, lambda v: v <= x)) for x in both)
    return sum(abs(Counter(now)[x] / len(now) - Counter(before)[x] / len(before)) for x in both) / 2


def test_drift_is_that_of_plain_shares(spark):
    draw = random.Random(2)
    number = lambda: draw.choice([None, float("nan"), float("inf"), -float("inf"), 0.0, -0.0, 1e-9, draw.gauss(0, 100), draw.randint(-5, 5) * 1.0])
    rows = []
    for day in [*range(25, 40), *range(100, 130)] * 6:
        text = draw.choice([None, "", "a", "A", "a ", "x" * 100, "x" * 99 + "y"])
        tags = draw.choice([None, [], ["a"], ["a", None], ["a", "a"]])
        rows.append((_day(day), number(), draw.choice([None, draw.randint(0, 9)]), text, tags, draw.random() < 0.5 if day > 50 else None))
    rows.append((None, 1.0, 1, "a", [], True))
    names = ["x", "n", "text", "tags", "flag"]
    table = spark.createDataFrame(rows, "at timestamp, x double, n int, text string, tags array<string>, flag boolean")
    got = {(r["month"], r["name"]): r for r in drift.monthly_drift(table, "at").collect()}
    months = sorted({r[0].strftime("%Y-%m") for r in rows if r[0]})
    assert len(got) == (len(months) - 1) * len(names)
    for before, month in zip(months, months[1:]):
        for i, name in enumerate(names, 1):
            cells = [[r[i] for r in rows if r[0] and r[0].strftime("%Y-%m") == m] for m in (month, before)]
            kept = [[str(v) if isinstance(v, list) else v for v in c if v is not None and v == v] for c in cells]
            r = got[month, name]
            assert r["previous_month"] == before
            assert r["missing_percentage"] == round((len(cells[0]) - len(kept[0])) / len(cells[0]) * 100, 2)
            want = _distance("number" if name in "xn" else "", *kept)
            assert r["distance"] == (want if want is None else pytest.approx(want, abs=1e-12)), (month, name)


def test_drift_never_holds_the_values_of_several_columns_together(spark):
    table = spark.sql("select timestamp'2024-01-05' + make_dt_interval(id) at, id / 7 a, id * 2 b, string(id) c, string(id % 3) d from range(60)")
    found = drift.monthly_drift(table, "at")
    assert len({(r["month"], r["name"]) for r in found.collect()}) == 8
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert not re.search(r"Aggregate \[[^\]]*\bname#[^\]]*\bvalue#", plan)
