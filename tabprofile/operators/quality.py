"""Quality report: completeness, duplicate share, graded issues and a score.

All rules work on a one-row DataFrame of table counts (``rows``, ``columns``,
``missing_cells``, ``duplicate_rows``), so the same expressions serve a whole
table, every stored file at once (one row per file) or a running stream.

* completeness = round2((1 - missing / (rows * columns)) * 100), 100 with no cells
* incomplete share = round2(100 - completeness), from the rounded completeness
* duplicate share = round2(duplicates / rows * 100), 0 with no rows
* score = round2(completeness * 0.7 + (100 - duplicate share) * 0.3)
* an issue is raised whenever its count is positive; severity comes from the
  rounded share: 20 or more is high, 5 or more medium, anything else low.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabprofile.functions.rounding import round2, share, share_text

COMPLETENESS_WEIGHT = 0.7
UNIQUENESS_WEIGHT = 0.3
HIGH_SEVERITY_AT = 20
MEDIUM_SEVERITY_AT = 5

ISSUE_TYPE = "array<struct<code:string,severity:string,message:string,column:string>>"


def completeness_pct(rows: Column, columns: Column, missing: Column) -> Column:
    cells = rows * columns
    return F.when(
        cells > 0, round2((F.lit(1.0) - missing.cast("double") / cells.cast("double")) * F.lit(100.0))
    ).otherwise(F.lit(100.0))


def incomplete_pct(completeness: Column) -> Column:
    return round2(F.lit(100.0) - completeness)


def severity(pct: Column) -> Column:
    return (
        F.when(pct >= HIGH_SEVERITY_AT, "high")
        .when(pct >= MEDIUM_SEVERITY_AT, "medium")
        .otherwise("low")
    )


def score(completeness: Column, duplicate_share: Column) -> Column:
    return round2(
        completeness * F.lit(COMPLETENESS_WEIGHT)
        + (F.lit(100.0) - duplicate_share) * F.lit(UNIQUENESS_WEIGHT)
    )


def _issue(code: str, pct: Column, message: Column) -> Column:
    return F.struct(
        F.lit(code).alias("code"),
        severity(pct).alias("severity"),
        message.alias("message"),
        F.lit(None).cast("string").alias("column"),
    )


def issues(missing: Column, incomplete: Column, duplicates: Column, duplicate_share: Column) -> Column:
    """Array of the missing-value issue, then the duplicate-row issue, when present."""
    missing_issue = _issue(
        "missing_values",
        incomplete,
        F.concat(
            F.lit("Dataset contains "), missing.cast("string"), F.lit(" missing cells ("),
            share_text(incomplete), F.lit("% incomplete)."),
        ),
    )
    duplicate_issue = _issue(
        "duplicate_rows",
        duplicate_share,
        F.concat(
            F.lit("Dataset contains "), duplicates.cast("string"), F.lit(" duplicate rows ("),
            share_text(duplicate_share), F.lit("% of all rows)."),
        ),
    )
    return F.array_compact(
        F.array(F.when(missing > 0, missing_issue), F.when(duplicates > 0, duplicate_issue))
    ).cast(ISSUE_TYPE)


def quality_columns(counts: DataFrame, *keys: str) -> DataFrame:
    """All quality measures for each row of table counts, keeping ``keys``."""
    rows, cols = F.col("rows"), F.col("columns")
    missing, dups = F.col("missing_cells"), F.col("duplicate_rows")
    staged = counts.select(
        *keys,
        "rows",
        "columns",
        missing.alias("missing_cell_count"),
        dups.alias("duplicate_row_count"),
        completeness_pct(rows, cols, missing).alias("completeness_percentage"),
        share(dups, rows).alias("duplicate_percentage"),
    )
    comp, dshare = F.col("completeness_percentage"), F.col("duplicate_percentage")
    return staged.select(
        "*",
        incomplete_pct(comp).alias("incomplete_percentage"),
        score(comp, dshare).alias("score"),
        issues(F.col("missing_cell_count"), incomplete_pct(comp), F.col("duplicate_row_count"), dshare)
        .alias("issues"),
    )


def quality_report(counts: DataFrame, *keys: str) -> DataFrame:
    """``score, missing_cell_count, completeness_percentage, duplicate_percentage, issues``."""
    return quality_columns(counts, *keys).select(
        *keys, "score", "missing_cell_count", "completeness_percentage", "duplicate_percentage", "issues"
    )


def completeness(counts: DataFrame, *keys: str) -> DataFrame:
    """Needs no count of duplicate rows."""
    missing = F.col("missing_cells")
    complete = completeness_pct(F.col("rows"), F.col("columns"), missing)
    return counts.select(
        *keys,
        missing.alias("missing_cell_count"),
        complete.alias("completeness_percentage"),
        incomplete_pct(complete).alias("incomplete_percentage"),
    )


def quality_score(counts: DataFrame, *keys: str) -> DataFrame:
    return quality_columns(counts, *keys).select(*keys, "score")


def quality_issues(counts: DataFrame, *keys: str) -> DataFrame:
    """One row per issue: ``code, severity, message, column``."""
    return quality_columns(counts, *keys).select(*keys, F.inline("issues"))
