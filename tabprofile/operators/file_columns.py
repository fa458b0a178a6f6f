"""Types and cells of parsed CSV files, one file per row.

A parsed file holds its data records as an array of text arrays.  Everything
here is an expression over that row: columns are sliced out of the records and
typed from their text in one pass.  A file is bounded by the upload size limit,
so each row's arrays are bounded too.

Type rules, first match wins, on the non-missing cells of a column:
no data records: ``object``; every cell missing: ``float64``; all integers in
the signed 64-bit range: ``int64`` (``float64`` if any cell is missing); all
integers from 0 to 2^64-1: ``uint64``; all spelled true/false: ``bool``
(``object`` if any cell is missing); all decimal numbers or infinities:
``float64``; otherwise ``object``.  Cells compare by numeric value in numeric
columns ('007' equals '7', '1.0' equals '1'), by truth value in boolean ones
and as exact text otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tabprofile.sources.csv_text import (
    DECIMAL, FALSE_WORDS, INFINITY, INTEGER, MISSING_MARKERS, TRUE_WORDS, UINT64_MAX,
)

NUMERIC_LABELS = ["int64", "uint64", "float64"]
# How a boolean column with missing cells compares; its reported label is `object`.
BOOL_WITH_MISSING = "bool, some missing"
BOOLEANS = ["bool", BOOL_WITH_MISSING]


def is_missing_cell(c: Column) -> Column:
    """A cell is missing when its record is too short or its text is a marker."""
    return c.isNull() | c.isin(MISSING_MARKERS)


# What a cell's text can be read as, one bit each.  A column can be read as what all its
# cells can be read as; PRESENT and MISSING stay set if all cells are present, or missing.
INT64, UINT64, BOOLEAN, FLOAT, PRESENT, MISSING = 1, 2, 4, 8, 16, 32
ANYTHING = 63


def column_cells(rows: Column, j: Column) -> Column:
    """Cells of column ``j`` over all data records; null where a record is short."""
    return F.transform(rows, lambda r: F.get(r, j))


def _readings(c: Column) -> Column:
    """The bits of one cell; the first test that holds decides."""
    whole, small = c.rlike(INTEGER), c.try_cast("bigint")
    return (
        F.when(is_missing_cell(c), ANYTHING - PRESENT)
        .when(whole & (small >= 0), INT64 + UINT64 + FLOAT + PRESENT)
        .when(whole & small.isNotNull(), INT64 + FLOAT + PRESENT)
        .when(whole & c.try_cast("decimal(38,0)").between(F.lit(0), F.lit(str(UINT64_MAX)).cast("decimal(38,0)")), UINT64 + FLOAT + PRESENT)
        .when(whole | c.rlike(DECIMAL) | c.rlike(INFINITY), FLOAT + PRESENT)
        .when(c.isin(TRUE_WORDS + FALSE_WORDS), BOOLEAN + PRESENT)
        .otherwise(PRESENT)
    )


def label(kind: Column) -> Column:
    """The reported type label of a column's kind."""
    return F.when(kind == BOOL_WITH_MISSING, "object").otherwise(kind)


def infer_kind(cells: Column) -> Column:
    """How a column's cells are read and compared: its type label, except that
    boolean columns with missing cells are told apart from other objects."""
    common = F.aggregate(cells, F.lit(ANYTHING), lambda all_, c: all_.bitwiseAND(_readings(c)))
    return F.when(F.size(cells) == 0, "object").otherwise(F.transform(F.array(common), _kind)[0])


def _kind(common: Column) -> Column:
    can_be = lambda bit: common.bitwiseAND(F.lit(bit)) != 0
    return (
        F.when(can_be(MISSING), "float64")
        .when(can_be(INT64), F.when(can_be(PRESENT), "int64").otherwise("float64"))
        .when(can_be(UINT64), "uint64")
        .when(can_be(BOOLEAN), F.when(can_be(PRESENT), "bool").otherwise(BOOL_WITH_MISSING))
        .when(can_be(FLOAT), "float64")
        .otherwise("object")
    )


def canonical_cell(dtype: Column, c: Column) -> Column:
    """The cell as compared for equality under its column type; null if missing."""
    return (
        F.when(is_missing_cell(c), F.lit(None).cast("string"))
        .when(dtype.isin("int64", "uint64"), c.try_cast("decimal(20,0)").cast("string"))
        .when(dtype == "float64", (c.try_cast("double") + F.lit(0.0)).cast("string"))
        .when(dtype.isin(BOOLEANS), F.lower(c))
        .otherwise(c)
    )


def numeric_cell(c: Column) -> Column:
    return F.when(~is_missing_cell(c), c.try_cast("double"))


def json_cell(dtype: Column, c: Column) -> Column:
    """The cell as JSON text: numbers and booleans bare, text quoted, missing null."""
    as_double = c.try_cast("double")
    text = F.to_json(F.array(c))
    quoted = F.substring(text, F.lit(2), F.length(text) - 2)
    return (
        F.when(is_missing_cell(c), "null")
        .when(dtype.isin("int64", "uint64"), c.try_cast("decimal(20,0)").cast("string"))
        .when(dtype == "float64", F.when(F.abs(as_double) != F.lit(float("inf")), as_double.cast("string")).otherwise("null"))
        .when(dtype.isin(BOOLEANS), F.lower(c))
        .otherwise(quoted)
    )
