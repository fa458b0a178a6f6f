"""File-name and content-type checks applied to uploads before storing them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Content types accepted for CSV uploads, compared exactly.
CSV_CONTENT_TYPES = ["text/csv", "application/csv", "application/vnd.ms-excel"]
# Default upload size limit in bytes (10 MiB).
MAX_UPLOAD_BYTES = 10_485_760
MAX_NAME_CHARS = 255

FILENAME_REQUIRED = "A filename is required"
NOT_CSV = "Only CSV files are allowed"
BAD_CONTENT_TYPE = "Invalid CSV content type"
TOO_LARGE = "File exceeds the maximum allowed size"
EMPTY_FILE = "CSV file is empty"
NAME_TOO_LONG = "Filename exceeds 255 characters"


def base_name(path: Column) -> Column:
    """Text after the last '/', trailing slashes removed first; null stays null."""
    return F.regexp_extract(path, r"([^/]*)/*\z", 1)


def has_csv_extension(name: Column) -> Column:
    """True when the text from the last '.' is '.csv' in any case; a name whose
    only '.' is its first character has no extension."""
    return name.rlike(r"(?is)^.+\.csv\z")


def name_and_type_error(name: Column, content_type: Column) -> Column:
    """First failing check on the name and declared type, or null."""
    return (
        F.when(name.isNull() | (name == ""), FILENAME_REQUIRED)
        .when(~has_csv_extension(name), NOT_CSV)
        .when(content_type.isNull() | ~content_type.isin(CSV_CONTENT_TYPES), BAD_CONTENT_TYPE)
    )


def size_error(size: Column, limit: int = MAX_UPLOAD_BYTES) -> Column:
    return F.when(size > F.lit(limit), TOO_LARGE).when(size == 0, EMPTY_FILE)


def upload_error(name: Column, content_type: Column, size: Column, limit: int = MAX_UPLOAD_BYTES) -> Column:
    """The outcome of every ingest check in order; null when the upload is accepted."""
    return F.coalesce(
        name_and_type_error(name, content_type),
        size_error(size, limit),
        F.when(F.char_length(name) > MAX_NAME_CHARS, NAME_TOO_LONG),
    )


def stored_name(key: str) -> Column:
    """32 hex digits plus '.csv', derived from the input key so reruns reuse it."""
    return F.concat(F.md5(F.concat(F.lit("upload:"), F.col(key).cast("string"))), F.lit(".csv"))
