"""Removing lines that a site repeats on many of its pages.

For each site, the pages that contain a line are divided by all pages of the site; lines above a
ratio are boilerplate. Pages with the same text count once, so copies of one page do not make its
own lines look like boilerplate. At most (lines per page / ratio) lines of a site can lie above
the ratio, so a site's list is short however many pages it has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campusflow.llm.tables import WHITE, broadcast_if_small, corpus, staged

RATIO = 0.1
# A line of one page is not repeated, however few pages its site has.
LEAST_PAGES = 2


def line_key(line: Column) -> Column:
    return F.xxhash64(F.btrim(line, F.lit(WHITE)))


def site_boilerplate(pages: DataFrame, ratio: float = RATIO, least_pages: int = LEAST_PAGES) -> DataFrame:
    """One row per site with boilerplate, from rows (site, text): site and the keys of its lines."""
    solid = F.filter(F.split("text", "\n", -1), lambda line: F.btrim(line, F.lit(WHITE)) != "")
    page = F.xxhash64("text").alias("page")
    lines = pages.filter("text is not null").select("site", page, F.explode(F.array_distinct(F.transform(solid, line_key))).alias("line"))
    counted = lines.distinct().groupBy("site", "line").agg(F.count("*").alias("with_line")).filter(F.col("with_line") >= least_pages)
    totals = pages.filter("text is not null").select("site", page).distinct().groupBy("site").agg(F.count("*").alias("pages"))
    frequent = counted.alias("l").join(totals.alias("t"), F.expr("l.site <=> t.site")).filter(F.col("with_line") > F.col("pages") * ratio)
    return frequent.groupBy(F.col("l.site").alias("site")).agg(F.collect_list("line").alias("boilerplate"))


def drop_boilerplate(pages: DataFrame, site: str, ratio: float = RATIO, least_pages: int = LEAST_PAGES) -> DataFrame:
    """Remove each site's boilerplate lines from ``text``; other columns and the number of rows stay.

    ``site`` names the column that groups pages; null is a site of its own. Blank lines stay, a
    null text stays null, and a page of nothing but boilerplate gets an empty text. Lines are only
    boilerplate where ``least_pages`` different pages have them. Adds lines_removed.
    """
    found = broadcast_if_small(staged(site_boilerplate(pages.select(F.col(site).alias("site"), "text"), ratio, least_pages)))
    names = [c for c in pages.columns if c != "lines_removed"]
    row = F.struct(*[F.col(f"`{c}`") for c in names]).alias("row")
    joined = pages.select(row).alias("p").join(found.alias("b"), F.col(f"p.row.`{site}`").eqNullSafe(F.col("b.site")), "left")
    lines = F.split("row.text", "\n", -1)
    kept = F.when(F.col("boilerplate").isNull(), lines).otherwise(
        F.filter(lines, lambda line: ~F.array_contains("boilerplate", line_key(line))))
    parted = joined.select("row", lines.alias("lines"), kept.alias("kept"))
    return parted.select(
        *[F.array_join("kept", "\n").alias(c) if c == "text" else F.col(f"row.`{c}`") for c in names],
        F.coalesce(F.size("lines") - F.size("kept"), F.lit(0)).alias("lines_removed"))


def page_text(html: Column) -> Column:
    """The text of a web page, with a line for each block; scripts, styles and comments go."""
    for pattern, put in (
        (r"(?is)<(script|style|head)\b.*?</\1\s*>|<!--.*?-->", ""),
        (r"(?i)</?(p|div|li|ul|ol|h[1-6]|br|tr|table|nav|article|section|header|footer)\b[^>]*>", "\n"),
        (r"<[^>]*>", ""), ("&nbsp;", " "), ("&lt;", "<"), ("&gt;", ">"), ("&quot;", "\""), ("&amp;", "&"),
    ):
        html = F.regexp_replace(html, pattern, put)
    lines = F.transform(F.split(html, "\n", -1), lambda line: F.btrim(line, F.lit(WHITE)))
    return F.array_join(F.filter(lines, lambda line: line != ""), "\n")


def clean_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Text of every web page without the lines that its host repeats."""
    pages = corpus(spark, folder, "pages")
    host = F.lower(F.regexp_extract("url", r"^[A-Za-z][\w+.-]*://(?:[^/@]*@)?([^/:?#]+)", 1))
    texts = staged(pages.select("page_id", host.alias("host"), page_text(F.col("html")).alias("text")))
    return drop_boilerplate(texts, "host")
