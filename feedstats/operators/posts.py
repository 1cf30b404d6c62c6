"""Cleaning, retweet resolution, spans, tokens and slices of post tables.

All functions take and return DataFrames with the declared post schema (or a narrowed
projection of it) and are meant to be chained with ``DataFrame.transform``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedstats.functions.text import ENTITY_LISTS, entity_spans as spans_of, tokenize
from feedstats.functions.time import time_slice

# Name of the post table's resolved content column produced by resolve_retweets.
CONTENT = "content"


def drop_malformed(df: DataFrame) -> DataFrame:
    """Keep rows whose outer ``text`` and ``created_at`` are both non-null."""
    return df.filter(F.col("text").isNotNull() & F.col("created_at").isNotNull())


def drop_retweets(df: DataFrame, enabled: bool = True) -> DataFrame:
    """Keep originals and quotes: rows with a null ``retweeted_status``.

    A frame without the column has no retweets; ``enabled=False`` keeps everything.
    """
    if not enabled or "retweeted_status" not in df.columns:
        return df
    return df.filter(F.col("retweeted_status").isNull())


def resolve_retweets(df: DataFrame) -> DataFrame:
    """Add ``content = struct(text, hashtags, media, urls, user_mentions)``.

    A retweet takes all five from its original as a whole (never mixed per field); author
    and time stay the retweeter's. Quotes keep their own content.
    """
    rt = F.col("retweeted_status")

    def content(text, entities):
        return F.struct(text.alias("text"), *[entities[n].alias(n) for n in ENTITY_LISTS])

    own = content(F.col("text"), F.col("entities"))
    original = content(rt["text"], rt["entities"])
    return df.withColumn(CONTENT, F.when(rt.isNull(), own).otherwise(original))


def content_spans(content: str = CONTENT):
    """Entity spans of a resolved content column (hashtags, media, urls, mentions)."""
    return spans_of(F.col(content))


_TOKENS: dict[str, Column] = {}


def content_tokens(spark) -> Column:
    """The token expression over the ``content`` column, built once per Spark context.

    The expression is large; building it costs hundreds of calls into the JVM, so it is
    reused by every job of the same application.
    """
    key = spark.sparkContext.applicationId
    if key not in _TOKENS:
        _TOKENS.clear()
        _TOKENS[key] = tokenize(F.col(CONTENT)["text"], content_spans())
    return _TOKENS[key]


def with_tokens(df: DataFrame, column: str = "tokens") -> DataFrame:
    """Add the token array of each row's resolved content (see ``functions.text.tokenize``)."""
    if CONTENT not in df.columns:
        df = resolve_retweets(df)
    return df.withColumn(column, content_tokens(df.sparkSession))


def version(*ties: Column) -> Column:
    """What orders the deliveries of one post, the latest last; ``ties`` are compared at the end."""
    return F.struct(
        "retweet_count", "favorite_count", "text", "created_at", "lang",
        F.col("user.screen_name").alias("screen_name"), F.col("user.id").alias("user_id"), *ties,
    )


def point(coordinates: Column) -> tuple[Column, Column]:
    """Longitude and latitude of ``coordinates.coordinates``; both null without a whole point."""
    longitude, latitude = F.get(coordinates, 0), F.get(coordinates, 1)
    whole = longitude.isNotNull() & latitude.isNotNull()
    return F.when(whole, longitude).alias("longitude"), F.when(whole, latitude).alias("latitude")


def latest_post_versions(posts: DataFrame) -> DataFrame:
    """One whole row per post id, its latest delivery, and ``deliveries``, the rows of that id.

    Counts only grow, so the latest delivery is the one with the most retweets, then favorites;
    rows that still tie are told apart by their contents. Rows are ranked before they are
    brought together, so a post that was delivered very often is one row per task.
    """
    latest = posts.groupBy("id").agg(
        F.max_by(F.struct(*posts.columns), version()).alias("post"), F.count(F.lit(1)).alias("deliveries")
    )
    return latest.select("post.*", "deliveries")


def post_tokens(df: DataFrame, ignore_retweets: bool = False) -> DataFrame:
    """Posts ready for word reports: malformed rows dropped, retweets resolved, tokenized."""
    cleaned = df.transform(drop_malformed).transform(drop_retweets, ignore_retweets)
    return cleaned.transform(with_tokens)


def explode_tokens(df: DataFrame, keep: list, column: str = "tokens", alias: str = "word") -> DataFrame:
    """One row per token, keeping the ``keep`` columns.

    ``explode_outer`` plus a null filter rather than ``explode``: for ``explode`` the optimizer
    infers a filter on the array's size, for which every post would be tokenized twice.
    """
    return df.select(*keep, F.explode_outer(column).alias(alias)).filter(F.col(alias).isNotNull())


def tokenize_posts(df: DataFrame, keep: tuple[str, ...] = ("id",)) -> DataFrame:
    """One row per token: the ``keep`` columns, ``position`` (emission order) and ``token``."""
    tokens = post_tokens(df)
    rows = tokens.select(*keep, F.posexplode_outer("tokens").alias("position", "token"))
    return rows.filter(F.col("token").isNotNull())


def assign_time_slices(df: DataFrame, hours: int = 6, column: str = "time_slice") -> DataFrame:
    """Add the ``hours``-long wall-clock slice label of each row's ``created_at``."""
    return df.withColumn(column, time_slice(F.col("created_at"), hours))


# -- DuckDB statements of the same results over the raw ``posts`` table ----------------------

DROP_MALFORMED_SQL = """
SELECT id, created_at, text, "user".screen_name AS screen_name
FROM posts WHERE text IS NOT NULL AND created_at IS NOT NULL
"""

DROP_RETWEETS_SQL = """
SELECT id, "user".screen_name AS screen_name, is_quote_status
FROM posts WHERE retweeted_status IS NULL
"""

RESOLVED_POSTS_SQL = """
WITH r AS (
  SELECT id, "user".screen_name AS screen_name, created_at,
         CASE WHEN retweeted_status IS NULL THEN text ELSE retweeted_status.text END AS text,
         CASE WHEN retweeted_status IS NULL THEN entities ELSE retweeted_status.entities END AS e
  FROM posts)
SELECT id, screen_name, created_at, text,
       CAST(coalesce(len(e.hashtags), 0) AS INTEGER) AS n_hashtags,
       CAST(coalesce(len(e.media), 0) AS INTEGER) AS n_media,
       CAST(coalesce(len(e.urls), 0) AS INTEGER) AS n_urls,
       CAST(coalesce(len(e.user_mentions), 0) AS INTEGER) AS n_mentions
FROM r
"""

ENTITY_SPANS_SQL = """
WITH r AS (
  SELECT id,
         CASE WHEN retweeted_status IS NULL THEN text ELSE retweeted_status.text END AS text,
         CASE WHEN retweeted_status IS NULL THEN entities ELSE retweeted_status.entities END AS e
  FROM posts)
SELECT id, text,
       list_concat(
         coalesce(list_transform(e.hashtags, lambda x: x.indices), []),
         coalesce(list_transform(e.media, lambda x: x.indices), []),
         coalesce(list_transform(e.urls, lambda x: x.indices), []),
         coalesce(list_transform(e.user_mentions, lambda x: x.indices), [])) AS spans
FROM r WHERE text IS NOT NULL
"""

TIME_SLICES_SQL = """
WITH p AS (
  SELECT id, created_at,
         CASE WHEN regexp_full_match(created_at,
                   '[A-Za-z]{3} [A-Za-z]{3} \\d{2} \\d{2}:\\d{2}:\\d{2} [+-]\\d{4} \\d{4}')
              THEN try_strptime(substr(created_at, 5, 15) || ' ' || substr(created_at, 27, 4),
                                '%b %d %H:%M:%S %Y') END AS wall
  FROM posts WHERE text IS NOT NULL AND created_at IS NOT NULL),
s AS (
  SELECT id, created_at,
         date_trunc('day', wall) + to_hours(CAST(hour(wall) - hour(wall) % 6 AS BIGINT)) AS start
  FROM p)
SELECT id, created_at,
       strftime(start, '%Y-%m-%d %H:%M') || ' - ' ||
       strftime(start + INTERVAL 6 HOUR - INTERVAL 1 MINUTE, '%Y-%m-%d %H:%M') AS time_slice
FROM s
"""
