"""Removal of boilerplate lines, judged by how common they are on their own site.

Menus, notices and footers recur on many pages of one site, but may be rare in
the whole corpus.  A line is boilerplate on a site when the share of the site's
pages that contain it exceeds a ratio.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabprofile.llm.columns import checkpointed, free_name

# Up to this many boilerplate lines (8 bytes each) over all sites are sent to every
# executor; beyond it, pages are joined to them by site.
BROADCAST_LINES = 2_000_000
WHITE_SPACE = " \t\n\x0b\f\r"


def _lines(text: Column) -> Column:
    return F.split(text, "\n")


def _line_key(line: Column) -> Column:
    """What lines are compared by: a hash of the line without outer white space; null for blank lines."""
    bare = F.btrim(line, F.lit(WHITE_SPACE))
    return F.when(bare != "", F.xxhash64(bare))


def _line_keys(text: Column) -> Column:
    return F.transform(_lines(text), _line_key)


def boilerplate(pages: DataFrame, site: str, text: str, ratio: float, min_pages: int) -> DataFrame:
    """The boilerplate lines of each site: ``site, least, lines, copies``.

    ``lines`` has the key of each line and how many pages contain it, ``least`` is
    the number of pages from which a line is boilerplate, and ``copies`` maps the
    hash of each text that is itself on so many pages to their number.

    A site's row is short however large the site is: if its pages have ``m``
    different lines on average, at most ``m / ratio`` lines can exceed the ratio,
    and at most ``1 / ratio`` texts.
    """
    own = pages.select(
        F.coalesce(F.col(site).cast("string"), F.lit("")).alias("site"),
        F.xxhash64(F.col(text)).alias("page"),
        F.array_compact(F.array_distinct(_line_keys(F.coalesce(F.col(text), F.lit(""))))).alias("lines"),
    )
    least = F.greatest(F.floor(F.lit(ratio) * F.count("*")) + 1, F.lit(min_pages))
    totals = own.groupBy("site").agg(least.alias("least"))

    def frequent(values: DataFrame, value: str) -> DataFrame:
        counts = values.groupBy("site", value).agg(F.count("*").alias("pages")).where(F.col("pages") >= min_pages)
        return counts.join(totals, "site").where(F.col("pages") >= F.col("least"))

    lines = frequent(own.select("site", F.explode("lines").alias("line")), "line")
    copies = frequent(own.select("site", "page"), "page")
    return lines.groupBy("site", "least").agg(F.collect_list(F.struct("line", "pages")).alias("lines")).join(
        copies.groupBy("site").agg(F.map_from_entries(F.collect_list(F.struct("page", "pages"))).alias("copies")), "site", "left"
    )


def drop_boilerplate(
    pages: DataFrame, site: str = "source", text: str = "text", ratio: float = 0.05, min_pages: int = 5
) -> tuple[DataFrame, str]:
    """``pages`` with boilerplate lines taken out of ``text``, and the name of a
    new column that counts the lines taken from each page.

    A line goes when more than ``ratio`` of its site's pages, and at least
    ``min_pages`` of them, contain it; repeats within a page count once.  Blank
    lines stay.  Where one whole text is on so many pages, its lines recur because
    the page was copied: from those pages only lines go that are as common on the
    site's other pages, and the rest is left to duplicate detection.  Null texts
    stay null, null sites count as one site (together with the empty name), and
    repeated rows count as pages of their own.
    """
    key, known, mine, gone = (free_name(pages, n) for n in ("site_key", "site_lines", "page_lines", "lines_dropped"))
    common = checkpointed(boilerplate(pages, site, text, ratio, min_pages)).select(
        F.col("site").alias(key), F.struct("least", "lines", "copies").alias(known)
    )
    if (common.agg(F.sum(F.size(f"{known}.lines"))).first()[0] or 0) <= BROADCAST_LINES:
        common = F.broadcast(common)
    joined = pages.withColumn(key, F.coalesce(F.col(site).cast("string"), F.lit(""))).join(common, key, "left")
    copies = F.col(f"{known}.copies")[F.xxhash64(F.col(text))]
    elsewhere = F.filter(f"{known}.lines", lambda x: x["pages"] - copies >= F.col(f"{known}.least"))
    lines = F.when(copies.isNull(), F.col(f"{known}.lines")).otherwise(elsewhere)["line"]
    # The few common lines that this page has; most pages have none and skip the rest.
    hit = F.array_intersect(_line_keys(F.col(text)), F.coalesce(lines, F.array().cast("array<bigint>")))
    found = joined.withColumn(mine, hit).drop(key, known)
    is_common = lambda line: F.coalesce(F.array_contains(F.col(mine), _line_key(line)), F.lit(False))
    dropped = F.size(F.filter(_lines(F.col(text)), is_common))
    counted = found.withColumn(gone, F.when(F.size(mine) > 0, dropped).otherwise(0))
    cleaned = F.array_join(F.filter(_lines(F.col(text)), lambda line: ~is_common(line)), "\n")
    return counted.withColumn(text, F.when(F.col(gone) > 0, cleaned).otherwise(F.col(text))).drop(mine), gone
