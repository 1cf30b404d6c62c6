"""The batch post report: five rankings from one archive, sharing one token table.

Steps: read the archive with the declared schema, register it as the ``posts`` view,
tokenize once into a pre-aggregated ``(word, screen_name, time_slice, count)`` table that
is written to the shared folder (computed once, lineage cut, survives executor loss),
derive the five rankings from it, and write each one while timing it.

Every ranking is bounded (top 20, 20 x 5, 20 per slice), so nothing unbounded reaches one
task: per-group limits run before their shuffle, and the authors of a word are ranked only
for the 20 words already chosen (a broadcast semi-join of 20 rows).
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedstats.operators import reports as R
from feedstats.operators.posts import assign_time_slices, post_tokens
from feedstats.session import new_output_dir
from feedstats.sources.posts import read_posts, register_posts

REPORT_COLUMNS = "report string, group string, group_total bigint, item string, count bigint, rank int"


def shared_tokens(posts: DataFrame, hours: int) -> DataFrame:
    """Occurrences per (word, author, slice), combined map-side before the shuffle.

    Each post also adds one row with a null word, so the same table carries the number of
    posts per author and slice (posts without tokens included).
    """
    tokens = assign_time_slices(post_tokens(posts), hours)
    words = F.concat(F.array(F.lit(None).cast("string")), F.col("tokens"))
    return (
        tokens.select(
            F.col("user")["screen_name"].alias("screen_name"), "time_slice", F.explode_outer(words).alias("word")
        )
        .groupBy("word", "screen_name", "time_slice")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def _rows(df: DataFrame, report: str, group, group_total, item, count="count") -> DataFrame:
    return df.select(
        F.lit(report).alias("report"),
        F.lit(None).cast("string").alias("group") if group is None else F.col(group).cast("string").alias("group"),
        F.lit(None).cast("bigint").alias("group_total") if group_total is None
        else F.col(group_total).cast("bigint").alias("group_total"),
        F.col(item).cast("string").alias("item"),
        F.col(count).cast("bigint").alias("count"),
        F.col("rank").cast("int").alias("rank"),
    )


def build_reports(
    spark: SparkSession,
    posts: DataFrame,
    tokens: DataFrame,
    top: int = 20,
    authors_per_word: int = 5,
) -> dict[str, DataFrame]:
    """The five rankings as DataFrames in the common report layout."""
    posts.createOrReplaceTempView("posts")
    authors = R.ranked(R.active_authors(posts), "total_count", "screen_name", top)

    post_rows = tokens.filter(F.col("word").isNull())
    tokens = tokens.filter(F.col("word").isNotNull())
    words_all = tokens.groupBy("word").agg(F.sum("count").alias("count"))
    words = R.ranked(words_all, "count", "word", top)
    hashtags = R.ranked(words_all.filter(F.col("word").startswith("#")), "count", "word", top)

    top_words = R.ranked(words_all.withColumnRenamed("count", "total"), "total", "word", top).select(
        "word", "total"
    )
    pairs = (
        tokens.join(F.broadcast(top_words.select("word")), "word", "left_semi")
        .groupBy("word", "screen_name")
        .agg(F.sum("count").alias("count"))
    )
    per_word = R.top_authors_per_word(pairs, authors_per_word)

    slice_words = (
        tokens.filter(F.col("time_slice").isNotNull())
        .groupBy("time_slice", "word")
        .agg(F.sum("count").alias("count"))
    )
    slice_totals = (
        post_rows.filter(F.col("time_slice").isNotNull())
        .groupBy("time_slice")
        .agg(F.sum("count").alias("total_tweets"))
    )
    slices = R.top_words_per_slice(slice_words, top, slice_totals)
    return {
        "authors": _rows(authors, "authors", None, None, "screen_name", "total_count"),
        "words": _rows(words, "words", None, None, "word"),
        "hashtags": _rows(hashtags, "hashtags", None, None, "word"),
        "authors_per_word": _rows(per_word, "authors_per_word", "word", "total", "screen_name"),
        "words_per_slice": _rows(slices, "words_per_slice", "time_slice", "total_tweets", "word"),
    }


def post_report(
    spark: SparkSession,
    posts_path: str,
    out_dir: str | None = None,
    fmt: str = "parquet",
    log: Callable[[str], None] = print,
) -> DataFrame:
    """Run the five reports over the archive at ``posts_path`` and return their rows.

    Each report is written under ``out_dir/report=<name>`` (a new folder by default) and
    its elapsed time is printed. The result is read back from what was written.
    """
    out_dir = out_dir or new_output_dir(spark, "post-report")
    posts = read_posts(spark, posts_path, fmt)
    schema = register_posts(posts, "posts", cache=False)
    log(f"posts schema: {len(schema.fields)} top-level fields")

    started = time.perf_counter()
    shared_tokens(posts, 6).write.mode("error").parquet(f"{out_dir}-tokens")
    tokens = spark.read.parquet(f"{out_dir}-tokens")
    log(f"tokens: {time.perf_counter() - started:.3f} s")

    for name, df in build_reports(spark, posts, tokens).items():
        started = time.perf_counter()
        df.drop("report").write.mode("error").parquet(f"{out_dir}/report={name}")
        log(f"{name}: {time.perf_counter() - started:.3f} s")

    return spark.read.schema(REPORT_COLUMNS).parquet(out_dir).select(
        "report", "group", "group_total", "item", "count", "rank"
    )
