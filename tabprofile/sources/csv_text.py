"""CSV files held as bytes in a table, parsed inside Spark expressions.

Stored files arrive as rows ``(stored_filename, content)``.  Each file is
parsed within its own row by built-in regular-expression and higher-order
functions; only the repair of header names is a Python function.  Every task
reads whole files independently.  Files are bounded by the upload size limit,
which bounds the arrays one row holds.

Parsing rules (the dialect of the profile service):

* content is UTF-8; a leading byte-order mark is dropped;
* records end at LF, CRLF or CR outside quotes; fields split at commas outside
  quotes;
* a field opening with a double quote runs to the next lone quote, ``""``
  inside is one quote, commas and line breaks inside are kept, and any text
  after the closing quote joins the field;
* lines that are empty or hold only spaces and tabs are skipped;
* the first record is the header, later records are data records; a record
  shorter than the header is padded with missing cells.

A file is unreadable, first reason first, when its bytes are not UTF-8, when
no line holds anything but spaces, tabs and line breaks, or when a quoted
field is never closed or a data record is longer than the header.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabprofile.functions.staging import staged

# Error messages of an unreadable file, in the order they are checked.
NOT_UTF8 = "CSV file must use UTF-8 encoding"
NO_DATA = "CSV file contains no data"
NOT_PARSED = "CSV file could not be parsed"

# One field: a quoted field with its trailing text, or an unquoted field.
# Possessive quantifiers keep Java's matcher iterative on long inputs.
FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"[^,\r\n]*+|(?!")[^,\r\n]*+)'
# One record: fields separated by commas, up to a line break outside quotes.
RECORD = FIELD + r"(?:," + FIELD + r")*+"
# A field followed by its comma (records get a trailing comma appended).
FIELD_WITH_COMMA = "(" + FIELD + "),"
# A complete quoted field at the start of a field.
QUOTED_AT_FIELD_START = r'(?:^|(?<=[,\r\n]))"[^"]*+(?:""[^"]*+)*+"'
# A quote that still opens a field once complete quoted fields are removed.
OPEN_QUOTE = r'(?:^|[,\r\n])"'
BLANK_LINE = r"^[ \t]*\z"
HAS_DATA = r"[^ \t\r\n]"

# Cell texts read as missing values, exactly as written (case and spaces matter).
MISSING_MARKERS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
]

# Cell texts read as booleans.
TRUE_WORDS = ["True", "TRUE", "true"]
FALSE_WORDS = ["False", "FALSE", "false"]

INTEGER = r"^[+-]?[0-9]+\z"
DECIMAL = r"^[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"
INFINITY = r"(?i)^[+-]?inf(?:inity)?\z"
UINT64_MAX = 2**64 - 1


def decoded_text(content: Column) -> Column:
    """The bytes as text with a leading byte-order mark removed."""
    return F.regexp_replace(content.cast("string"), "^﻿", "")


def split_records(text: Column) -> Column:
    """Array of the raw text of every non-blank record, header first."""
    records = F.regexp_extract_all(text, F.lit(RECORD), 0)
    return F.filter(records, lambda r: ~r.rlike(BLANK_LINE))


def split_fields(record: Column) -> Column:
    """Array of the raw (still quoted) fields of one record."""
    return F.regexp_extract_all(F.concat(record, F.lit(",")), F.lit(FIELD_WITH_COMMA), 1)


def unquote(field: Column) -> Column:
    """Field text: quotes removed, ``""`` read as one quote, trailing text kept."""
    quoted = r'(?s)^"((?:[^"]++|"")*+)"(.*)$'
    inner = F.replace(F.regexp_extract(field, quoted, 1), F.lit('""'), F.lit('"'))
    return F.when(field.startswith('"'), F.concat(inner, F.regexp_extract(field, quoted, 2))).otherwise(field)


def has_unclosed_quote(text: Column) -> Column:
    return F.regexp_replace(text, QUOTED_AT_FIELD_START, "Q").rlike(OPEN_QUOTE)


def unique_names(names: list[str]) -> list[str]:
    """Header names made unique: empty ones become ``Unnamed: <position>`` and a
    name already given to an earlier column gets the first free ``.<k>`` suffix."""
    given, next_suffix = {}, {}
    for i, name in enumerate(names):
        name = name or f"Unnamed: {i}"
        unique = name
        if name in given:
            k = next_suffix.get(name, 1)
            while f"{name}.{k}" in given:
                k += 1
            next_suffix[name] = k + 1
            unique = f"{name}.{k}"
        given[unique] = None
    return list(given)


def repaired_names(raw: Column) -> Column:
    """:func:`unique_names` of a header.  A header can hold millions of equal names,
    which needs counters by name; no built-in expression keeps such a table."""
    repair = unique_names

    @F.arrow_udf("array<string>")
    def apply(headers: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in headers:
            yield pa.array([repair(h) if h is not None else None for h in batch.to_pylist()], pa.list_(pa.string()))

    return apply(raw)


def spread(files: DataFrame, *key: str) -> DataFrame:
    """Deal files to tasks, by their key.

    Parsing takes far longer than moving the bytes, and many small files share
    one Parquet row group, which a single task would read and parse alone.  This
    is the only shuffle of a file's profile: whatever is grouped by file or by
    parts of a file later is already in one place.
    """
    return files.repartition(int(files.sparkSession.conf.get("spark.sql.shuffle.partitions")), *key)


def parse_files(files: DataFrame, content: str = "content") -> DataFrame:
    """Parse every file: validity, repaired header and data records.

    Keeps the input's other columns and adds ``valid``, ``error``,
    ``header`` (repaired names), ``column_count`` and ``rows`` (array of data
    records, each an array of unquoted field texts, not padded).  ``header``
    and ``rows`` are null for unreadable files.
    """
    keep = [c for c in files.columns if c != content]
    files = spread(files, *keep)
    text = decoded_text(F.col(content))
    checked = files.select(
        *keep,
        F.is_valid_utf8(F.col(content).cast("string")).alias("_utf8"),
        text.alias("_text"),
    ).select(
        *keep,
        "_utf8",
        F.col("_text").rlike(HAS_DATA).alias("_has_data"),
        has_unclosed_quote(F.col("_text")).alias("_unclosed"),
        "_text",
    )
    readable = F.col("_utf8") & F.col("_has_data") & ~F.col("_unclosed")
    split = staged(
        checked,
        *keep,
        "_utf8",
        "_has_data",
        "_unclosed",
        F.when(readable, F.transform(split_records(F.col("_text")), split_fields)).alias("_records"),
    )
    recs = F.col("_records")
    data_recs = F.slice(recs, 2, F.greatest(F.size(recs) - 1, F.lit(0)))
    fields = staged(
        split,
        *keep,
        "_utf8",
        "_has_data",
        "_unclosed",
        F.transform(F.get(recs, 0), unquote).alias("_header_raw"),
        F.transform(data_recs, lambda r: F.transform(r, unquote)).alias("_rows"),
        F.coalesce(F.array_max(F.transform(data_recs, F.size)), F.lit(0)).alias("_widest"),
    )
    error = (
        F.when(~F.col("_utf8"), NOT_UTF8)
        .when(~F.col("_has_data"), NO_DATA)
        .when(F.col("_unclosed") | (F.col("_widest") > F.size("_header_raw")), NOT_PARSED)
    )
    with_error = fields.select(*keep, "_header_raw", "_rows", error.alias("error"))
    ok = F.col("error").isNull()
    done = staged(
        with_error,
        *keep,
        ok.alias("valid"),
        "error",
        F.when(ok, F.col("_header_raw")).alias("_header"),
        F.when(ok, F.size("_header_raw")).cast("int").alias("column_count"),
        F.when(ok, F.col("_rows")).alias("rows"),
    )
    return done.select(*keep, "valid", "error", repaired_names(F.col("_header")).alias("header"), "column_count", "rows")


def readable_files(files: DataFrame, content: str = "content") -> DataFrame:
    """Only the readable files, parsed."""
    return parse_files(files, content).where("valid").drop("valid", "error")
