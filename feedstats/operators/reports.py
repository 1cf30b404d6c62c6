"""Word, hashtag, author and time-slice reports over post tables.

Counting is plain DataFrame aggregation, so Spark combines partial counts before every
shuffle. Rankings use ``row_number`` with a deterministic tie-break (key ascending, nulls
last); per-group top-k lets Spark insert a partial group limit before the shuffle, so a
hot group (one word used by millions of authors) sends at most k rows per map task.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedstats.operators.posts import (
    TIME_SLICES_SQL,
    assign_time_slices,
    drop_malformed,
    drop_retweets,
    explode_tokens,
    post_tokens,
)

SLICE_HOURS = 6
SKETCHES_MERGED = 256


def _author() -> Column:
    return F.col("user")["screen_name"]


# -- ranking helpers ---------------------------------------------------------------------

def top_k(df: DataFrame, order: list[Column], k: int, rank: str = "rank") -> DataFrame:
    """First ``k`` rows by ``order`` with a 1-based ``rank``.

    The limit is applied first (a bounded top-k, no global sort), so the final numbering
    runs over at most ``k`` rows.
    """
    return df.orderBy(*order).limit(k).withColumn(rank, F.row_number().over(Window.orderBy(*order)))


def top_per_group(
    df: DataFrame, group: list[str], order: list[Column], k: int, rank: str = "rank"
) -> DataFrame:
    """First ``k`` rows of each group by ``order``, numbered from 1; ties cut by ``order``."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).filter(F.col(rank) <= k)


def by_count(count: str, key: str) -> list[Column]:
    return [F.col(count).desc(), F.col(key).asc_nulls_last()]


# -- token-based reports -----------------------------------------------------------------

def token_rows(posts: DataFrame, ignore_retweets: bool = False, hours: int | None = None) -> DataFrame:
    """One row per token: ``word``, ``screen_name`` (outer author), optionally ``time_slice``."""
    tokens = post_tokens(posts, ignore_retweets)
    cols = [_author().alias("screen_name")]
    if hours is not None:
        tokens = assign_time_slices(tokens, hours)
        cols.append("time_slice")
    return explode_tokens(tokens, cols)


def word_counts(posts: DataFrame, ignore_retweets: bool = False) -> DataFrame:
    """``(word, count)`` over every token; case-sensitive, entities included."""
    return token_rows(posts, ignore_retweets).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def hashtag_counts(posts: DataFrame, ignore_retweets: bool = False) -> DataFrame:
    """``(word, count)`` of tokens starting with ``#`` (cut from the text, not the entity)."""
    return (
        token_rows(posts, ignore_retweets)
        .filter(F.col("word").startswith("#"))
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def attach_word_totals(pairs: DataFrame) -> DataFrame:
    """Add ``total`` = the word's count over all authors to ``(word, screen_name, count)``."""
    totals = pairs.groupBy("word").agg(F.sum("count").alias("total"))
    return pairs.join(totals, "word")


def word_author_counts(posts: DataFrame, ignore_retweets: bool = False) -> DataFrame:
    """``(word, screen_name, count)``; a null author is its own group."""
    return (
        token_rows(posts, ignore_retweets)
        .groupBy("word", "screen_name")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def words_by_author(posts: DataFrame, ignore_retweets: bool = False) -> DataFrame:
    """``(word, screen_name, count, total)`` with the word's total over all authors."""
    return attach_word_totals(word_author_counts(posts, ignore_retweets)).select(
        "word", "screen_name", "count", "total"
    )


def top_authors_per_word(pairs: DataFrame, k: int = 5) -> DataFrame:
    """First ``k`` authors of each word by count, then name (nulls last); totals before the cut.

    Ranking runs on the ``(word, screen_name, count)`` pairs before the totals are joined,
    so Spark's partial group limit applies before the shuffle by word; the totals join
    then touches only ``k`` rows per word.
    """
    pairs = pairs.select("word", "screen_name", "count")
    ranked = top_per_group(pairs, ["word"], by_count("count", "screen_name"), k)
    totals = pairs.groupBy("word").agg(F.sum("count").alias("total"))
    return ranked.join(totals, "word").select("word", "total", F.col("rank").cast("int"), "screen_name", "count")


def posts_per_slice(posts: DataFrame, hours: int = SLICE_HOURS, ignore_retweets: bool = False) -> DataFrame:
    """``(time_slice, total_tweets)`` after dropping malformed rows; posts without tokens count."""
    sliced = assign_time_slices(drop_retweets(drop_malformed(posts), ignore_retweets), hours)
    return (
        sliced.filter(F.col("time_slice").isNotNull())
        .groupBy("time_slice")
        .agg(F.count(F.lit(1)).alias("total_tweets"))
    )


def attach_slice_totals(slice_words: DataFrame, totals: DataFrame) -> DataFrame:
    """Inner join of per-slice word counts to post totals (a slice without tokens vanishes).

    The totals hold one row per slice, so adaptive execution broadcasts them.
    """
    return slice_words.join(totals, "time_slice", "inner")


def slice_word_counts(posts: DataFrame, hours: int = SLICE_HOURS, ignore_retweets: bool = False) -> DataFrame:
    """``(time_slice, word, count)`` for every slice with tokens."""
    rows = token_rows(posts, ignore_retweets, hours).filter(F.col("time_slice").isNotNull())
    return rows.groupBy("time_slice", "word").agg(F.count(F.lit(1)).alias("count"))


def words_by_slice(posts: DataFrame, hours: int = SLICE_HOURS, ignore_retweets: bool = False) -> DataFrame:
    """``(time_slice, word, count, total_tweets)`` for every slice with tokens."""
    counts = slice_word_counts(posts, hours, ignore_retweets)
    totals = posts_per_slice(posts, hours, ignore_retweets)
    return attach_slice_totals(counts, totals).select("time_slice", "word", "count", "total_tweets")


def top_words_per_slice(slice_words: DataFrame, k: int = 20, totals: DataFrame | None = None) -> DataFrame:
    """First ``k`` words of each slice by count, then word; the post total is unchanged.

    With ``totals`` given, ``slice_words`` is ``(time_slice, word, count)`` and is ranked
    before the totals are attached (partial group limit before the shuffle).
    """
    cols = ["time_slice", "word", "count"] if totals is not None else ["time_slice", "word", "count", "total_tweets"]
    ranked = top_per_group(slice_words.select(*cols), ["time_slice"], by_count("count", "word"), k)
    if totals is not None:
        ranked = attach_slice_totals(ranked, totals)
    return ranked.select("time_slice", F.col("rank").cast("int"), "word", "count", "total_tweets")


def hashtag_trends_per_slice(slice_words: DataFrame, k: int = 10, totals: DataFrame | None = None) -> DataFrame:
    """First ``k`` hashtags of each slice by count, then tag."""
    return top_words_per_slice(slice_words.filter(F.col("word").startswith("#")), k, totals)


def nest_rankings(ranked: DataFrame) -> DataFrame:
    """One row per slice holding ``array<struct<rank, word, count>>`` in rank order."""
    return ranked.groupBy("time_slice", "total_tweets").agg(
        F.sort_array(F.collect_list(F.struct("rank", "word", "count"))).alias("words")
    ).select("time_slice", "total_tweets", "words")


def nest_authors_per_word(ranked: DataFrame) -> DataFrame:
    """One row per word holding ``array<struct<rank, screen_name, count>>`` in rank order, the most
    frequent words first."""
    authors = F.sort_array(F.collect_list(F.struct("rank", "screen_name", "count")))
    return ranked.groupBy("word", "total").agg(authors.alias("authors")).orderBy(F.desc("total"), "word")


# -- estimates ---------------------------------------------------------------------------

def sketch_size(error: float) -> int:
    """Items a frequent-items sketch must track for counts within ``error`` x N.

    The sketch's a-priori error is 3.5 / size of the total count.
    """
    return max(10000, math.ceil(3.5 / error))


def approx_top_words(posts: DataFrame, k: int = 20, error: float = 0.001) -> DataFrame:
    """``(word, estimate)`` of the ``k`` most frequent tokens, each within ``error`` x N.

    Every task counts in one frequent-items sketch of bounded size. Sketches are merged in groups
    of tasks first, then the groups' sketches.
    """
    size = sketch_size(error)
    tasks = token_rows(posts).withColumn("tasks", F.floor(F.spark_partition_id() / SKETCHES_MERGED))
    groups = tasks.groupBy("tasks").agg(F.expr(f"approx_top_k_accumulate(word, {size})").alias("sketch"))
    # Without any token there is no group, and so no row.
    merged = groups.groupBy(F.lit("all")).agg(F.expr(f"approx_top_k_combine(sketch, {size})").alias("sketch"))
    top = merged.select(F.expr(f"approx_top_k_estimate(sketch, {int(k)})").alias("top"))
    return top.select(F.inline("top")).select(F.col("item").alias("word"), F.col("count").cast("bigint").alias("estimate"))


def approx_distinct_authors_per_slice(posts: DataFrame, hours: int = SLICE_HOURS, rsd: float = 0.01) -> DataFrame:
    """``(time_slice, authors)``: HyperLogLog++ estimate of distinct screen names per slice."""
    sliced = assign_time_slices(drop_malformed(posts), hours).filter(F.col("time_slice").isNotNull())
    return sliced.groupBy("time_slice").agg(
        F.approx_count_distinct(_author(), rsd).cast("double").alias("authors")
    )


# -- author reports ----------------------------------------------------------------------

def active_authors(posts: DataFrame) -> DataFrame:
    """``(screen_name, total_count)``: archived rows per non-null author screen name."""
    return (
        posts.filter(_author().isNotNull())
        .groupBy(_author().alias("screen_name"))
        .agg(F.count(F.lit(1)).alias("total_count"))
    )


def ranked(df: DataFrame, count: str, key: str, k: int) -> DataFrame:
    """Global top ``k`` of ``(key, count)`` as ``(rank, key, count)``."""
    out = top_k(df, by_count(count, key), k)
    return out.select(F.col("rank").cast("int"), key, count)


# -- DuckDB statements of the same results over the raw ``posts`` table ----------------------

ACTIVE_AUTHORS_DUCKDB_SQL = """
SELECT "user".screen_name AS screen_name, count(*) AS total_count
FROM posts WHERE "user".screen_name IS NOT NULL GROUP BY 1
"""

TOP_AUTHORS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY total_count DESC, screen_name) AS INTEGER) AS rank,
       screen_name, total_count
FROM ({ACTIVE_AUTHORS_DUCKDB_SQL}) a
ORDER BY total_count DESC, screen_name LIMIT 20
"""

POSTS_PER_SLICE_SQL = f"""
SELECT time_slice, count(*) AS total_tweets
FROM ({TIME_SLICES_SQL}) t WHERE time_slice IS NOT NULL GROUP BY 1
"""
