"""CSV parsing, validation and per-file profiles on files built here.

The CSV snippets are made up for the tests, including deliberately broken ones.
"""

import pytest

from tabprofile.plans import stored_files as S


def files(spark, *contents):
    return spark.createDataFrame(
        [(f"f{i}.csv", c) for i, c in enumerate(contents)], "stored_filename string, content binary"
    )


def one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0]


@pytest.mark.parametrize(
    "content,error",
    [
        (b"a,b\n1,2\n3,4,5\n", "CSV file could not be parsed"),
        (b'a,b\n1,"x\n2,y\n', "CSV file could not be parsed"),
        (b"a\ncaf\xe9\n", "CSV file must use UTF-8 encoding"),
        (b"\n\n", "CSV file contains no data"),
        (b" \t\r\n", "CSV file contains no data"),
        (b"a,b\n", None),
        (b"a,b\n1\n", None),
        (b'a\n5" disk\n', None),
    ],
)
def test_validation(spark, content, error):
    assert one(S.validate(files(spark, content)))["error"] == error


def test_quotes_and_line_breaks(spark):
    df = files(spark, b'a,b\n"x ""y"", z",1\n"l1\nl2",2\n')
    cells = sorted((r["row_number"], r["column_position"], r["value"]) for r in S.cells(df).collect())
    assert cells == [(1, 0, 'x "y", z'), (1, 1, "1"), (2, 0, "l1\nl2"), (2, 1, "2")]


def test_repaired_header(spark):
    names = [r["name"] for r in S.header_names(files(spark, b"a,a,,A,a.1,a\n1,2,3,4,5,6\n")).orderBy("column_position").collect()]
    assert names == ["a", "a.1", "Unnamed: 2", "A", "a.1.1", "a.2"]


def test_blank_and_short_lines(spark):
    shape = one(S.shapes(files(spark, b"a,b\n\n1,2\n   \n,\n")))
    assert (shape["row_count"], shape["column_count"]) == (2, 2)
    summary = S.column_summaries(files(spark, b"a,b\n1\n2,3\n")).collect()
    assert sum(r["missing_count"] for r in summary) == 1


def test_missing_markers(spark):
    summary = S.column_summaries(files(spark, b'a,b\nNA,1\nnull,\n"",N/A\nNa, NA\n')).collect()
    assert sum(r["missing_count"] for r in summary) == 5


def test_types_and_typed_comparison(spark):
    df = files(spark, b"i,f,t,d,b,u\n007,1.0,x,2024-01-02,true,18446744073709551615\n7,1,x,1d,FALSE,1\n")
    rows = {r["name"]: r for r in S.column_summaries(df).collect()}
    assert {k: v["data_type"] for k, v in rows.items()} == {
        "i": "int64", "f": "float64", "t": "object", "d": "object", "b": "bool", "u": "uint64",
    }
    assert rows["i"]["unique_count"] == 1 and rows["f"]["unique_count"] == 1
    assert one(S.shapes(files(spark, b"a,b\n007,1.0\n7,1\n,\n,NA\n")))["duplicate_row_count"] == 2


def test_numeric_statistics_and_quality(spark):
    df = files(spark, b"v,name\n10,a\n11,b\n12,c\n13,d\n1000,e\n")
    stats = [r for r in S.column_summaries(df).collect() if r["name"] == "v"][0]["numeric_statistics"]
    assert (stats["outlier_count"], stats["outlier_percentage"], stats["median"]) == (1, 20.0, 12.0)
    q = one(S.quality(files(spark, b"a,b\n1,\n1,\n")))
    assert (q["score"], q["issue_codes"]) == (50.0, ["missing_values", "duplicate_rows"])
    q = one(S.quality(files(spark, b"a,b\n")))
    assert q["score"] == 100.0


def test_previews_are_typed_json(spark):
    import json

    df = files(spark, b"n,x,s,b\n007,1.5,hi,true\n,inf,\"q\"\"x\",false\n")
    recs = [json.loads(r["record"]) for r in S.previews(df).orderBy("position").collect()]
    assert recs == [{"n": 7.0, "x": 1.5, "s": "hi", "b": True}, {"n": None, "x": None, "s": 'q"x', "b": False}]
