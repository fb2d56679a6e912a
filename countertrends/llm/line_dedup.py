"""Removing lines that many pages of one site repeat.

A line is boilerplate on a site when more than a given share of the site's
pages contain it.  At most (lines per page / share) lines of a site can be,
so each site's boilerplate is one short array, and pages are cleaned where
they lie: their texts are not split into rows and put together again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from countertrends.operators.materialize import materialize

MAX_SHARE = 0.05
MIN_PAGES = 2


def page_host(url: Column) -> Column:
    """Lower-case host of an address, without ``www.`` and port; null if it has none."""
    host = F.regexp_extract(F.lower(url), r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?(?:www\.)?([^/?#:]+)", 1)
    return F.when(host != "", host)


def html_lines(html: Column) -> Column:
    """Visible text of a page, one line for each block-level element."""
    text = F.regexp_replace(html, r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->", "")
    text = F.regexp_replace(text, r"(?i)</?(?:title|h[1-6]|p|div|br|hr|li|ul|ol|tr|td|th|table|pre|nav|header|footer|article|section|aside|main|body|head)\b[^>]*>", "\n")
    text = F.regexp_replace(text, r"<[^>]+>", "")
    return F.trim(F.regexp_replace(text, r"[ \t\r]*\n\s*", "\n"), F.lit("\n "))


def _line_key(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def boilerplate_lines(pages: DataFrame, host_col: str, text_col: str, max_share: float = MAX_SHARE,
                      min_pages: int = MIN_PAGES) -> DataFrame:
    """``host`` and ``line_keys``: the lines on more than ``max_share`` of a host's pages, and on ``min_pages`` or more.

    A line counts once per page, without its outer blanks; blank lines
    don't count.  Pages of a host with the same lines count as one page, so
    a text with many copies is not taken for boilerplate.  Rows without a
    host are left out.
    """
    rows = pages.select(F.col(host_col).alias("host"), F.split(F.col(text_col), "\n").alias("lines")).where("host IS NOT NULL")
    lines = F.filter("lines", lambda line: F.trim(line) != "")
    distinct = materialize(rows.select("host", F.array_distinct(F.transform(lines, _line_key)).alias("lines")).distinct(), "page-lines")
    totals = distinct.groupBy("host").agg(F.count(F.lit(1)).alias("pages"))
    counts = (distinct.select("host", F.explode("lines").alias("line"))
              .groupBy("host", "line").agg(F.count(F.lit(1)).alias("with_line"))
              .where(F.col("with_line") >= min_pages))
    return (counts.join(totals, "host").where(F.col("with_line") > max_share * F.col("pages"))
            .groupBy("host").agg(F.collect_list("line").alias("line_keys")))


def drop_boilerplate(pages: DataFrame, host_col: str, text_col: str = "text", max_share: float = MAX_SHARE,
                     min_pages: int = MIN_PAGES) -> DataFrame:
    """``pages`` with the boilerplate lines of each host taken out of ``text_col``.

    All rows and columns stay, in place; a page of nothing but boilerplate
    gets an empty text.  Null texts, and pages without a host, stay as they
    are.  Lines are told apart by 64-bit hashes, which are only compared
    with the few boilerplate lines of the same host.
    """
    # Written first, so that Spark knows its size when it picks the join.
    found = materialize(boilerplate_lines(pages, host_col, text_col, max_share, min_pages), "boilerplate")
    host, keys = F.col("boilerplate.host"), F.col("boilerplate.line_keys")
    kept = F.array_join(F.filter(F.split(F.col(f"pages.`{text_col}`"), "\n"), lambda line: (
        F.trim(line) == "") | ~F.array_contains(keys, _line_key(line))), "\n")
    text = F.when(keys.isNull(), F.col(f"pages.`{text_col}`")).otherwise(kept).alias(text_col)
    joined = pages.alias("pages").join(found.alias("boilerplate"), F.col(f"pages.`{host_col}`") == host, "left")
    return joined.select(*[text if c == text_col else F.col(f"pages.`{c}`") for c in pages.columns])
