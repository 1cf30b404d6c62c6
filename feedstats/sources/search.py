"""Saved search result pages: unnesting into posts and resume cursors.

A page file is ``<collector>/<query>-page<N>.json`` holding up to 100 statuses and the
metadata of the request, whose ``next_results`` names the ``max_id`` of the next page.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedstats.sources.posts import conform_posts

_PAGE = "-page(\\d+)\\.json$"


def page_number(path) -> F.Column:
    return F.regexp_extract(path, _PAGE, 1).try_cast("int")


def search_name(path) -> F.Column:
    """The search a page belongs to: its path without ``-page<N>.json``."""
    return F.regexp_replace(path, _PAGE, "")


def unnest_search_pages(pages: DataFrame) -> DataFrame:
    """One row per status of every page: ``path, page, position, status``."""
    return pages.select(
        "path",
        page_number(F.col("path")).alias("page"),
        F.posexplode("statuses").alias("position", "status"),
    )


def search_posts_archive(pages: DataFrame) -> DataFrame:
    """The unnested statuses conformed to the declared post schema."""
    return conform_posts(unnest_search_pages(pages).select("status.*"))


def search_cursors(pages: DataFrame) -> DataFrame:
    """Resume point per search: ``search, next_page, max_id, exhausted``.

    ``next_page`` is the least page number >= 0 with no page file. Every page marks its own number as
    present and the next one as a possible gap, which holds the ``max_id`` of the page before it; so
    the pages are read once, and no search is sorted or gathered as a whole. A gap without ``max_id``
    means that the search is exhausted.
    """
    page = page_number(F.col("path")).cast("long")
    max_id = F.regexp_extract(F.col("search_metadata")["next_results"], "max_id=(\\d+)", 1).try_cast("bigint")

    def mark(number, present: bool, found) -> F.Column:
        return F.struct(number.cast("long").alias("page"), F.lit(present).alias("present"), found.cast("long").alias("max_id"))

    nothing = F.lit(None)
    marks = F.explode(F.array(mark(page, True, nothing), mark(page + 1, False, max_id), mark(F.lit(0), False, nothing)))
    marked = pages.filter(page.isNotNull()).select(search_name(F.col("path")).alias("search"), marks.alias("mark"))
    numbers = marked.groupBy("search", "mark.page").agg(F.bool_or("mark.present").alias("present"), F.max("mark.max_id").alias("max_id"))
    gaps = numbers.filter(~F.col("present")).groupBy("search").agg(F.min(F.struct("page", "max_id")).alias("gap"))
    return gaps.select(
        "search",
        F.col("gap.page").cast("int").alias("next_page"),
        F.col("gap.max_id").alias("max_id"),
        ((F.col("gap.page") > 0) & F.col("gap.max_id").isNull()).alias("exhausted"),
    )


# -- DuckDB statements of the same results over the raw ``search_pages`` table ---------------

UNNEST_SEARCH_PAGES_SQL = """
WITH u AS (
  SELECT path,
         TRY_CAST(regexp_extract(path, '-page(\\d+)\\.json$', 1) AS INTEGER) AS page,
         CAST(generate_subscripts(statuses, 1) - 1 AS INTEGER) AS position,
         unnest(statuses) AS s
  FROM search_pages)
SELECT path, page, position, s.id AS id, s.created_at AS created_at, s.text AS text,
       s.lang AS lang, s."user".screen_name AS screen_name
FROM u
"""

SEARCH_CURSORS_SQL = """
WITH p AS (
  SELECT regexp_replace(path, '-page(\\d+)\\.json$', '') AS search,
         TRY_CAST(regexp_extract(path, '-page(\\d+)\\.json$', 1) AS INTEGER) AS page,
         search_metadata.next_results AS next_results
  FROM search_pages),
k AS (SELECT search, page, next_results FROM p WHERE page IS NOT NULL),
cand AS (SELECT search, page + 1 AS page FROM k UNION SELECT search, 0 FROM k),
gap AS (
  SELECT c.search, min(c.page) AS next_page FROM cand c
  WHERE NOT EXISTS (SELECT 1 FROM k WHERE k.search = c.search AND k.page = c.page)
  GROUP BY c.search)
SELECT g.search, CAST(g.next_page AS INTEGER) AS next_page,
       CASE WHEN g.next_page > 0 THEN TRY_CAST(NULLIF(regexp_extract(k.next_results, 'max_id=(\\d+)', 1), '') AS BIGINT) END AS max_id,
       g.next_page > 0 AND TRY_CAST(NULLIF(regexp_extract(k.next_results, 'max_id=(\\d+)', 1), '') AS BIGINT) IS NULL AS exhausted
FROM gap g LEFT JOIN k ON k.search = g.search AND k.page = g.next_page - 1
"""
