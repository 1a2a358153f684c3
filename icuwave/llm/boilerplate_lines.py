"""Removes lines that a site repeats on many of its pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from icuwave.llm.shared import stored, with_own_names

# Tags that stand within a line of text.
_INLINE_TAGS = ("a|abbr|b|bdi|bdo|cite|code|em|font|i|img|kbd|label|mark|q|s|samp|small|span|strong|"
                "sub|sup|time|u|var|wbr")


def html_text(html: Column) -> Column:
    """Visible text of a page, with one line per block element.

    Tags within a line vanish; scripts, styles, comments and all other tags become line breaks, and
    the most frequent character references are resolved.
    """
    text = F.regexp_replace(html, rf"</?(?i:{_INLINE_TAGS})(?:\s[^>]*)?>", "")
    text = F.regexp_replace(
        text, r"<(?:((?i:script|style))\b[^>]*>(?s:.*?)</(?i:\1)\s*>|!--(?s:.*?)-->|[^>]*>)\s*", "\n")
    text = F.regexp_replace(text, r"\n\s+", "\n")
    for name, char in (("&nbsp;", " "), ("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'),
                       ("&amp;", "&")):
        text = F.replace(text, F.lit(name), F.lit(char))
    return F.trim(text, F.lit(" \n"))


def url_host(url: Column) -> Column:
    """Lower-case host of a URL without user and port, null if it has none."""
    host = F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)
    return F.nullif(F.lower(host), F.lit(""))


def _line_key(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


@with_own_names
def drop_boilerplate_lines(pages: DataFrame, text: str = "text", host: str = "host",
                           max_ratio: float = 0.05, min_pages: int = 3,
                           keep_emptied: bool = False) -> DataFrame:
    """Drops from ``text`` every line found on more than ``max_ratio`` of its host's different pages.

    A line counts once per page, compared without surrounding blanks, and pages with equal lines
    count as one, so copies of a page do not make its content boilerplate. A line is boilerplate if
    at least ``min_pages`` different pages of the host hold it and their share of the host's
    different pages exceeds ``max_ratio``. The result has the input's rows and columns, and
    ``lines_dropped`` (long).

    Defined results: a null text stays null; a page whose lines all go has an empty text, or with
    ``keep_emptied`` its whole text; blank lines are kept; pages with a null host belong to no site
    and stay as they are; repeated rows stay; an empty table gives an empty table. A column already
    called ``lines_dropped`` is replaced.

    Line counts are summed before the shuffle, so a line on a third of all pages is one row per
    task. A host has at most (lines per page / ``max_ratio``) boilerplate lines, which bounds the
    list that is joined to its pages. Lines are compared by 64-bit hash within one host.
    """
    lines = F.split(F.col(text), "\r?\n")
    known = pages.where(F.col(host).isNotNull())
    # A trimmed blank line has no content to compare.
    per_page = known.select(
        F.col(host).alias("_site"),
        F.transform(F.filter(lines, lambda x: F.trim(x) != ""), _line_key).alias("_lines"))
    different = (per_page.groupBy("_site", F.xxhash64("_lines").alias("_page"))
                 .agg(F.first("_lines").alias("_lines")))
    # The null line stands for the page itself, so its count is the number of pages.
    marks = F.concat(F.coalesce(F.array_distinct("_lines"), F.array().cast("array<bigint>")),
                     F.array(F.lit(None).cast("long")))
    counts = stored(different.select("_site", F.explode(marks).alias("_line"))
                    .groupBy("_site", "_line").agg(F.count("*").alias("_with"))
                    .where((F.col("_with") >= min_pages) | F.col("_line").isNull()), "line-counts")
    totals = counts.where(F.col("_line").isNull()).select("_site", F.col("_with").alias("_pages"))
    boilerplate = (counts.where(F.col("_line").isNotNull()).join(totals, "_site")
                   .where(F.col("_with") > max_ratio * F.col("_pages"))
                   .groupBy("_site").agg(F.collect_set("_line").alias("_boilerplate")))
    boilerplate = stored(boilerplate, "boilerplate")

    joined = pages.drop("lines_dropped").join(boilerplate, F.col(host) == F.col("_site"), "left")
    kept = F.filter(lines, lambda x: (F.trim(x) == "")
                    | ~F.array_contains(F.col("_boilerplate"), _line_key(x)))
    marked = joined.withColumn("_kept", F.when(F.col("_boilerplate").isNotNull(), kept))
    changed = F.size("_kept") < F.size(lines)
    if keep_emptied:
        changed &= F.exists("_kept", lambda x: F.trim(x) != "")
    return (marked
            .withColumn("lines_dropped", F.when(changed, F.size(lines) - F.size("_kept"))
                        .otherwise(0).cast("long"))
            .withColumn(text, F.when(changed, F.array_join("_kept", "\n")).otherwise(F.col(text)))
            .drop("_site", "_boilerplate", "_kept"))
