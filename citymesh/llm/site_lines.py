"""Removal of site boilerplate: lines that recur on a large share of a site's pages.

Headers, menus and notices repeat across a site, so a line's frequency is
judged against the number of pages of its own site.  Exact copies of a page
count as one page, so a page published many times isn't taken for boilerplate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citymesh.session import checkpoint
from citymesh.sources.tables import read_table

# Line hashes of 8 bytes each that may be sent to every task; more are joined by a shuffle.
BROADCAST_LINES = 4_000_000
# Two pages with a common line may be versions of one text; three or more show a habit of the site.
LEAST_PAGES = 3


def _lines(text: Column) -> Column:
    return F.split(text, "\n")


def _key(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def boilerplate_lines(
    docs: DataFrame, site_col: str = "source", text_col: str = "text", percent: int = 10, min_pages: int = 5
) -> DataFrame:
    """(site, line, pages, site_pages): hashes of the lines on more than ``percent`` of a site's distinct pages.

    Lines are compared without surrounding spaces; blank lines don't count.
    A line must recur on ``min_pages`` distinct pages, as a share means little
    on a site of a few pages.  A site with fewer pages, but three at least, has
    as boilerplate the lines on all of them.  Rows without a site form one site
    of their own.
    """
    pages = docs.select(F.col(site_col).alias("site"), F.col(text_col).alias("text")).where("text is not null")
    pages = pages.select("site", F.xxhash64("text").alias("page"), _lines(F.col("text")).alias("lines"))
    lines = pages.select(
        "site",
        "page",
        # The null entry stands for the page itself, so one pass counts lines and pages.
        F.explode(
            F.array_distinct(
                F.concat(
                    F.array(F.lit(None).cast("long")),
                    F.transform(F.filter("lines", lambda x: F.trim(x) != ""), _key),
                )
            )
        ).alias("line"),
    ).distinct()
    counts = checkpoint(lines.groupBy("site", "line").agg(F.count(F.lit(1)).alias("pages")).where(f"line is null or pages >= {min(min_pages, LEAST_PAGES)}"))
    sites = counts.where("line is null").select(F.col("site").alias("_site"), F.col("pages").alias("site_pages"))
    return (
        counts.where("line is not null")
        .join(sites, F.col("site").eqNullSafe(F.col("_site")))
        .where(F.col("pages") >= F.least(F.lit(min_pages), "site_pages"))
        .where(F.col("pages") * 100 > F.col("site_pages") * percent)
        .select("site", "line", "pages", "site_pages")
    )


def _marked(docs: DataFrame, site_col: str, text_col: str, percent: int, min_pages: int) -> DataFrame:
    """Each row as ``row`` with its lines and the hashes of its site's boilerplate."""
    found = checkpoint(boilerplate_lines(docs, site_col, text_col, percent, min_pages))
    # At most 100 / percent times the lines of an average page come together for a site.
    sites = found.groupBy(F.col("site").alias("_site")).agg(F.collect_list("line").alias("_known"))
    sites = F.broadcast(sites) if found.count() <= BROADCAST_LINES else sites
    rows = docs.select(F.struct("*").alias("row"), F.col(site_col).alias("_at"), F.col(text_col).alias("_text"))
    return rows.join(sites, F.col("_at").eqNullSafe(F.col("_site")), "left").select("row", "_text", "_known")


KEPT = "filter(split(_text, '\\n'), x -> not array_contains(_known, xxhash64(trim(x))))"


def drop_boilerplate_lines(
    docs: DataFrame, site_col: str = "source", text_col: str = "text", percent: int = 10, min_pages: int = 5
) -> DataFrame:
    """All rows and columns, the text without its site's boilerplate lines.

    The other lines stay as they are, blank ones too.  A page of boilerplate
    only becomes an empty text, a null text stays null; repeated rows are
    treated alike.
    """
    rows = _marked(docs, site_col, text_col, percent, min_pages)
    text = F.when(F.col("_known").isNull(), F.col("_text")).otherwise(F.expr(f"array_join({KEPT}, '\\n')"))
    return rows.select(
        *[text.alias(c) if c == text_col else F.col("row").getField(c).alias(c) for c in docs.columns]
    )


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without its source's boilerplate, and how many lines that took away."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "text", F.col("text").alias("original"))
    lines = F.coalesce(F.size(_lines(F.col("original"))), F.lit(0))
    cleaned = drop_boilerplate_lines(docs)
    # What is left of a text that lost all its lines is empty, not one blank line.
    left = F.when(F.col("text") == "", F.when(F.col("original") == "", 1).otherwise(0)).otherwise(F.size(_lines(F.col("text"))))
    return cleaned.select(
        "doc_id", "source", "text", lines.cast("long").alias("n_lines"),
        (lines - F.coalesce(left, F.lit(0))).cast("long").alias("n_dropped"),
    )
