"""Removing lines that a site repeats on many of its pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from routewise.llm.urls import url_parts
from routewise.session import stage

#: A line on more than this share of its host's pages is boilerplate,
MOST_PAGES = 0.2
#: provided that it is on this many pages at least: on a host with a few pages, any line is on more than that share of them.
LEAST_PAGES = 2
#: Markup that ends a line: whole scripts, styles and comments, and tags of block elements.
LINE_ENDS = (
    r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|"
    r"</?(?:address|article|aside|blockquote|body|br|dd|div|dl|dt|fieldset|figcaption|figure|footer|form|h[1-6]|head|header|hr|html"
    r"|li|main|nav|ol|option|p|pre|section|table|tbody|td|tfoot|th|thead|title|tr|ul)\b[^>]*>"
)


def html_lines(html: Column) -> Column:
    """A page's lines of text, top to bottom, without tags and blank lines; null gives none."""
    text = F.regexp_replace(F.regexp_replace(F.coalesce(html, F.lit("")), LINE_ENDS, "\n"), r"<[^>]*>", "")
    return F.filter(F.transform(F.split(text, "\n"), F.btrim), lambda line: line != "")


def drop_site_lines(pages: DataFrame, most_pages: float = MOST_PAGES, least_pages: int = LEAST_PAGES) -> DataFrame:
    """Drop lines that are on more than ``most_pages`` of the pages of their host.

    Reads ``page_id``, ``host`` and ``lines``; returns page_id, host, n_lines,
    n_dropped and text (the lines that stay, joined by line breaks). A page
    counts once for a line that it repeats, and all of the line's occurrences
    are dropped. Repeated rows count as pages of their own. Null hosts form one
    site. A page without lines, or with null for them, keeps an empty text.

    The dropped lines of a host are few whatever its size: their shares add up
    to at most the mean number of lines on a page, so there are fewer than
    that mean divided by ``most_pages``. They travel as one row per host.
    """
    pages = pages.select("page_id", F.coalesce("host", F.lit("")).alias("site"), "host", F.coalesce("lines", F.array().cast("array<string>")).alias("lines"))
    totals = pages.groupBy("site").agg(F.count("*").alias("pages"))
    own = F.array_distinct(F.transform("lines", lambda line: F.xxhash64(line)))
    counts = pages.select("site", F.explode(own).alias("line")).groupBy("site", "line").count().where(F.col("count") >= least_pages)
    common = counts.join(totals, "site").where(F.col("count") > most_pages * F.col("pages"))
    common = common.groupBy("site").agg(F.collect_list("line").alias("common"))
    stays = F.filter("lines", lambda line: ~F.array_contains("common", F.xxhash64(line)))
    left = pages.join(common, "site", "left").withColumn("stays", F.when(F.col("common").isNull(), F.col("lines")).otherwise(stays))
    return left.select(
        "page_id", "host", F.size("lines").cast("bigint").alias("n_lines"), (F.size("lines") - F.size("stays")).cast("bigint").alias("n_dropped"),
        F.array_join("stays", "\n").alias("text"),
    )


def page_text_without_site_lines(spark: SparkSession, path: str) -> DataFrame:
    """The text of all ``pages`` without the lines that their host repeats."""
    pages = spark.read.parquet(f"{path}/pages.parquet")
    lines = pages.select("page_id", url_parts(F.col("url"))[0].alias("host"), html_lines(F.col("html")).alias("lines"))
    return drop_site_lines(stage(lines, "page_lines"))
