"""Profiles of stored CSV files, every file at once.

Input is a table of files ``(stored_filename, content)``.  Files are dealt to
tasks once, parsed there (``sources.csv_text``) and profiled
(``operators.file_profiles``).  Every job parses a file once and computes only
what it returns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprofile.functions.rounding import share
from tabprofile.functions.staging import staged
from tabprofile.operators import file_columns as fc
from tabprofile.operators import file_profiles as fp
from tabprofile.operators import quality as qops
from tabprofile.operators.preview import PREVIEW_ROWS
from tabprofile.session import job_folder
from tabprofile.sources.csv_text import parse_files
from tabprofile.sources.tables import read_table

KEY = "stored_filename"


def validate(files: DataFrame, key: str = KEY) -> DataFrame:
    """``key, valid, error`` for every file."""
    return parse_files(files.select(key, "content")).select(key, "valid", "error")


def missing_cells(files: DataFrame, key: str = KEY) -> DataFrame:
    """Cells and missing cells per file and column; nothing else is computed."""
    parsed = parse_files(files.select(key, "content")).where("valid").select(key, "column_count", "rows")
    positions = F.sequence(F.lit(0), F.col("column_count") - 1)
    per_column = parsed.select(key, F.posexplode(F.transform(positions, lambda j: fc.column_cells(F.col("rows"), j))).alias("column_position", "_cells"))
    return per_column.select(
        key,
        F.col("column_position").cast("int"),
        F.size("_cells").cast("bigint").alias("cells"),
        F.size(F.filter("_cells", fc.is_missing_cell)).cast("bigint").alias("missing_count"),
    )


def column_types(files: DataFrame, key: str = KEY) -> DataFrame:
    """Type label per file and column, and whether it gets numeric statistics."""
    kinds = fp.typed_files(files, key).select(key, F.posexplode("kinds").alias("column_position", "_kind"))
    return kinds.select(
        key, F.col("column_position").cast("int"), fc.label(F.col("_kind")).alias("data_type"), F.col("_kind").isin(fc.NUMERIC_LABELS).alias("is_numeric")
    )


def header_names(files: DataFrame, key: str = KEY) -> DataFrame:
    parsed = parse_files(files.select(key, "content")).where("valid")
    return parsed.select(key, F.posexplode("header").alias("column_position", "name")).select(
        key, F.col("column_position").cast("int"), "name"
    )


def cells(files: DataFrame, key: str = KEY) -> DataFrame:
    """One row per data record and header column: ``row_number, column_position, value``."""
    parsed = parse_files(files.select(key, "content")).where("valid")
    per_record = parsed.select(
        key, "column_count", F.posexplode("rows").alias("_i", "_fields")
    )
    return per_record.select(
        key,
        (F.col("_i") + 1).cast("bigint").alias("row_number"),
        F.posexplode(
            F.transform(F.sequence(F.lit(0), F.col("column_count") - 1), lambda j: F.get(F.col("_fields"), j))
        ).alias("column_position", "value"),
    ).select(key, "row_number", F.col("column_position").cast("int"), "value")


def column_summaries(files: DataFrame, key: str = KEY) -> DataFrame:
    """One row per file and column with type, counts and numeric statistics."""
    return fp.profiles(files, key).select(key, F.inline("columns"))


def shapes(files: DataFrame, key: str = KEY) -> DataFrame:
    return fp.table_counts(files, key).where("error is null").select(
        key, F.col("rows").alias("row_count"), F.col("columns").cast("int").alias("column_count"), F.col("duplicate_rows").alias("duplicate_row_count")
    )


def quality(files: DataFrame, key: str = KEY) -> DataFrame:
    """Per readable file: score, missing cells, completeness, duplicate share, issue codes."""
    q = qops.quality_columns(fp.table_counts(files, key).where("error is null"), key)
    return q.select(
        key,
        "score",
        "missing_cell_count",
        "completeness_percentage",
        "duplicate_percentage",
        F.transform("issues", lambda i: i["code"]).alias("issue_codes"),
    )


def issues(files: DataFrame, key: str = KEY) -> DataFrame:
    q = qops.quality_columns(fp.table_counts(files, key).where("error is null"), key)
    return q.select(key, F.inline("issues"))


def _preview_records() -> Column:
    """The first records of a typed file as JSON objects."""
    positions = F.sequence(F.lit(0), F.col("column_count") - 1)

    def record(r):
        pairs = F.transform(
            positions,
            lambda j: F.concat(
                F.regexp_replace(F.to_json(F.array(F.get("header", j))), r"^\[|\]$", ""),
                F.lit(":"),
                fc.json_cell(F.get("kinds", j), F.get(r, j)),
            ),
        )
        return F.concat(F.lit("{"), F.array_join(pairs, ","), F.lit("}"))

    return F.transform(F.slice("rows", 1, PREVIEW_ROWS), record)


def previews(files: DataFrame, key: str = KEY) -> DataFrame:
    """First five data records of each readable file as typed JSON objects."""
    return fp.typed_files(files, key).select(key, F.posexplode(_preview_records()).alias("position", "record")).select(
        key, (F.col("position") + 1).cast("int").alias("position"), "record"
    )


def nested_profiles(files: DataFrame, key: str = KEY) -> DataFrame:
    """The full profile of every file, nested as the profile service returns it, or its ``error`` alone."""
    profiled = fp.profiles(files, key, ("preview", _preview_records()))
    missing = F.aggregate("columns", F.lit(0).cast("bigint"), lambda a, s: a + s["missing_count"])
    table = profiled.select(
        "*", F.col("row_count").alias("rows"), F.col("column_count").cast("bigint").alias("_width"), missing.alias("missing_cells"),
        F.col("duplicate_row_count").alias("duplicate_rows"),
    )
    measured = qops.quality_columns(
        table.select(key, "error", "header", "preview", F.col("columns").alias("_columns"), "rows", F.col("_width").alias("columns"), "missing_cells", "duplicate_rows"),
        key, "error", "preview", "_columns",
    )
    cols = F.transform(
        F.col("_columns"),
        lambda s: F.struct(
            s["name"].alias("name"),
            s["data_type"].alias("data_type"),
            s["missing_count"].alias("missing_count"),
            share(s["missing_count"], F.col("rows")).alias("missing_percentage"),
            s["unique_count"].alias("unique_count"),
            s["numeric_statistics"].alias("numeric_statistics"),
        ),
    )
    quality_ = F.struct("score", "missing_cell_count", "completeness_percentage", "duplicate_percentage", "issues")
    return measured.select(
        key,
        "error",
        F.col("rows").alias("row_count"),
        F.col("columns").alias("column_count"),
        "duplicate_row_count",
        cols.alias("columns"),
        "preview",
        F.when(F.col("error").isNull(), quality_).alias("quality"),
    )


# -- jobs over the stored-file table ------------------------------------------

STAT_FIELDS = [
    "minimum", "maximum", "mean", "median", "standard_deviation",
    "first_quartile", "third_quartile", "outlier_count", "outlier_percentage",
]


def _stored(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "stored_files").select(KEY, "content")


def csv_validate(spark: SparkSession, root: str) -> DataFrame:
    """Readability of every stored file, with the reason when unreadable."""
    return validate(_stored(spark, root))


def csv_header_names(spark: SparkSession, root: str) -> DataFrame:
    return header_names(_stored(spark, root))


def csv_scan(spark: SparkSession, root: str) -> DataFrame:
    return cells(_stored(spark, root))


def normalize_nulls(spark: SparkSession, root: str) -> DataFrame:
    """Missing cells (markers included) per column of each readable file."""
    return missing_cells(_stored(spark, root))


def infer_types(spark: SparkSession, root: str) -> DataFrame:
    return column_types(_stored(spark, root))


def stored_file_unique_counts(spark: SparkSession, root: str) -> DataFrame:
    return column_summaries(_stored(spark, root)).select(KEY, "column_position", "unique_count")


def stored_file_numeric_statistics(spark: SparkSession, root: str) -> DataFrame:
    cs = column_summaries(_stored(spark, root)).where(F.col("numeric_statistics").isNotNull())
    return cs.select(KEY, "column_position", *[F.col("numeric_statistics")[f].alias(f) for f in STAT_FIELDS])


def stored_file_column_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Every column of every readable file: name, type, counts and statistics."""
    cs = column_summaries(_stored(spark, root))
    return cs.select(
        KEY, "column_position", "name", "data_type", "missing_count",
        share("missing_count", "cells").alias("missing_percentage"), "unique_count",
        *[F.col("numeric_statistics")[f].alias(f) for f in STAT_FIELDS],
    )


def stored_file_shapes(spark: SparkSession, root: str) -> DataFrame:
    return shapes(_stored(spark, root))


def stored_file_quality(spark: SparkSession, root: str) -> DataFrame:
    return quality(_stored(spark, root))


def stored_file_issues(spark: SparkSession, root: str) -> DataFrame:
    return issues(_stored(spark, root))


def stored_file_previews(spark: SparkSession, root: str) -> DataFrame:
    return previews(_stored(spark, root))


def catalog_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every catalog entry whose stored file exists and is readable."""
    cat = read_table(spark, root, "dataset_catalog").where(F.col(KEY).isNotNull())
    q = quality(_stored(spark, root)).select(KEY, "score", "completeness_percentage", "duplicate_percentage")
    return cat.join(q, KEY).select("id", "original_filename", "score", "completeness_percentage", "duplicate_percentage")


def _requested(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Each distinct profile request with its dataset's name, and the files that these requests are for."""
    from tabprofile.plans import catalog as C

    cat = read_table(spark, root, "dataset_catalog")
    resolved = C.resolve(read_table(spark, root, "profile_requests"), cat, read_table(spark, root, "stored_files"))
    named = resolved.join(cat.select(F.col("id").alias("dataset_id"), "original_filename"), "dataset_id", "left")
    return named, _stored(spark, root).join(resolved.where("ready").select(KEY), KEY, "left_semi")


def profile_request_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct profile request with its dataset name and error, or shape and score."""
    requests, files = _requested(spark, root)
    measured = qops.quality_columns(fp.table_counts(files, KEY), KEY, "error").select(
        KEY, F.col("error").alias("file_error"), F.col("rows").alias("row_count"), F.col("columns").cast("int").alias("column_count"), "score"
    )
    error = F.coalesce("error", "file_error")
    return requests.join(measured, KEY, "left").select(
        "request_id", "dataset_id", "original_filename", error.alias("error"),
        *[F.when(error.isNull(), F.col(c)).alias(c) for c in ("row_count", "column_count", "score")],
    )


def serve_profile_requests(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct profile request with the nested profile of its file, or the error."""
    requests, files = _requested(spark, root)
    profile = F.struct(
        "dataset_id", "original_filename", "row_count", "column_count", "duplicate_row_count", "columns",
        "preview", "quality",
    )
    error = F.coalesce("error", "file_error")
    return requests.join(nested_profiles(files).withColumnRenamed("error", "file_error"), KEY, "left").select(
        "request_id", "dataset_id", error.alias("error"), F.when(error.isNull(), profile).alias("profile")
    )


def profile_stored_files(spark: SparkSession, root: str) -> DataFrame:
    """Write the nested profile (or readability error) of every stored file.

    Profiles go to ``profiles`` under this job's folder in the shared work
    area, overwritten on each run; the written table is returned.
    """
    path = f"{job_folder(spark, 'profile_stored_files', root)}/profiles"
    nested_profiles(_stored(spark, root)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


TYPED_CELL_SCHEMA = (
    "stored_filename string, row_number bigint, column_position int, name string, "
    "data_type string, text string, number double, flag boolean"
)


def typed_cells(files: DataFrame, key: str = KEY) -> DataFrame:
    """Every cell of every readable file with its column's name and type.

    ``text`` is the unquoted cell (null when missing), ``number`` its numeric
    value in numeric columns and ``flag`` its truth value in boolean ones.
    """
    typed = fp.typed_files(files, key).where("error is null")
    named = F.transform("header", lambda name, i: F.struct(i.alias("column_position"), name.alias("name"), F.get("kinds", i).alias("kind")))
    prof = staged(typed, key, "rows", named.alias("columns"))
    records = F.when(F.size("rows") > 0, F.col("rows"))
    # A file without data records keeps one row per column, without a row number.
    per_record = prof.select(key, "columns", F.posexplode_outer(records).alias("_i", "_fields"))
    per_cell = per_record.select(
        key,
        (F.col("_i") + 1).cast("bigint").alias("row_number"),
        F.inline(F.transform("columns", lambda c: F.struct(
            c["column_position"].alias("column_position"), c["name"].alias("name"),
            fc.label(c["kind"]).alias("data_type"), c["kind"].alias("_kind"), F.get(F.col("_fields"), c["column_position"]).alias("_raw"),
        ))),
    )
    raw, dtype = F.col("_raw"), F.col("data_type")
    missing = fc.is_missing_cell(raw)
    return per_cell.select(
        key, "row_number", "column_position", "name", "data_type",
        F.when(~missing, raw).alias("text"),
        F.when(dtype.isin(fc.NUMERIC_LABELS), fc.numeric_cell(raw)).alias("number"),
        F.when(F.col("_kind").isin(fc.BOOLEANS) & ~missing, F.lower(raw) == "true").alias("flag"),
    )


def typed_table(cells_df: DataFrame, stored_filename: str) -> DataFrame:
    """One materialized file back as a table: ``row_number`` plus one typed column per header name."""
    one = cells_df.where(F.col(KEY) == stored_filename)
    cols = one.select("column_position", "name", "data_type").distinct().orderBy("column_position").collect()
    typed = {
        "int64": lambda: F.col("number").cast("bigint"),
        "uint64": lambda: F.col("text").try_cast("decimal(20,0)"),
        "float64": lambda: F.col("number"),
        "bool": lambda: F.col("flag"),
    }
    values = [
        F.first(F.when(F.col("column_position") == c["column_position"], typed.get(c["data_type"], lambda: F.col("text"))()), True)
        .alias(c["name"])
        for c in cols
    ]
    # Grouping keeps the columns; a file without data records has no row numbers.
    return one.groupBy("row_number").agg(*values).where(F.col("row_number").isNotNull())


def materialize_stored_files(spark: SparkSession, root: str) -> DataFrame:
    """Write every readable stored file as typed cells with a row-order column.

    One Parquet table holds all files, clustered by file name, so a later
    profile reads typed values instead of parsing CSV; ``typed_table`` turns
    one file back into its own typed table.  The written table is returned.
    """
    path = f"{job_folder(spark, 'materialize_stored_files', root)}/typed_cells"
    (
        typed_cells(_stored(spark, root))
        .repartition(KEY)
        .sortWithinPartitions(KEY, "row_number", "column_position")
        .write.mode("overwrite")
        .parquet(path)
    )
    return spark.read.parquet(path)
