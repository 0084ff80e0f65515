"""Removal of lines that most pages of a site share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.pages import host_of
from cohortlens.session import stored

# What carries no text, and the tags that end a line of it.
HIDDEN = r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->"
BREAKS = r"(?i)<(?:/?(?:address|article|aside|blockquote|body|dd|div|dl|dt|footer|form|h[1-6]|head|header|hr|html|" \
         r"li|main|nav|ol|p|section|table|td|th|title|tr|ul)\b[^>]*|br\s*/?)>"


def page_lines(html: str | Column) -> Column:
    """Lines of text of a page, without tags and outer blanks; empty lines are left out."""
    text = F.regexp_replace(F.regexp_replace(html, HIDDEN, ""), BREAKS, "\n")
    lines = F.split(F.regexp_replace(text, r"<[^>]*>", ""), r"\s*\n\s*")
    return F.filter(F.transform(F.coalesce(lines, F.array()), F.trim), lambda line: line != "")


def drop_boilerplate(pages: DataFrame, most: float = 0.5, least_pages: int = 3, id_col: str = "page_id",
                     url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``(id, host, text, n_lines, n_dropped)`` per page, without its site's boilerplate.

    A line is boilerplate if more than ``most`` of its host's pages hold it, however often each
    does.  Hosts with fewer than ``least_pages`` pages say nothing and lose nothing.  Pages without
    a host count as one site; null and empty pages come back with empty text.
    """
    rows = pages.select(F.col(id_col).alias("id"), host_of(url_col).alias("host"), page_lines(html_col).alias("lines"))
    totals = rows.groupBy("host").agg(F.count(F.lit(1)).alias("pages")).where(F.col("pages") >= least_pages)
    held = rows.select("host", F.explode(F.array_distinct("lines")).alias("line")).groupBy("host", "line").agg(
        F.count(F.lit(1)).alias("held"))
    shared = held.where(F.col("held") > 1).join(totals, "host").where(F.col("held") > most * F.col("pages"))
    # A host has at most 1 / most times as many such lines as its pages have on average.
    site = stored(shared.groupBy("host").agg(F.collect_list("line").alias("shared")))
    kept = F.filter("lines", lambda line: F.coalesce(~F.array_contains("shared", line), F.lit(True)))
    return rows.join(site, "host", "left").select(
        F.col("id").alias(id_col), "host", "lines", kept.alias("kept")).select(
        id_col, "host", F.array_join("kept", "\n").alias("text"), F.size("lines").alias("n_lines"),
        (F.size("lines") - F.size("kept")).alias("n_dropped"))
