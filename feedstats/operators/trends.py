"""What is new or telling in the words of posts: trends per time slice and further terms to track."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedstats.functions.text import let
from feedstats.operators.posts import drop_malformed, with_tokens
from feedstats.operators.reports import SLICE_HOURS, by_count, posts_per_slice, slice_word_counts, top_per_group
from feedstats.operators.selection import first_matching_phrase, terms
from feedstats.session import stored


def trending_words(posts: DataFrame, hours: int = SLICE_HOURS, k: int = 20) -> DataFrame:
    """The ``k`` words of each slice that stand out most against all slices before it.

    A word is expected as often per post as in all earlier slices together. The score is the
    difference from that, in units of its usual spread; only words above expectation have a row, and
    the earliest slice has none. A word has one row per slice when earlier counts are summed up.
    """
    earlier = Window.orderBy("time_slice").rowsBetween(Window.unboundedPreceding, -1)
    totals = posts_per_slice(posts, hours).withColumn("posts_before", F.sum("total_tweets").over(earlier))
    of_word = Window.partitionBy("word").orderBy("time_slice").rowsBetween(Window.unboundedPreceding, -1)
    words = slice_word_counts(posts, hours).withColumn("before", F.coalesce(F.sum("count").over(of_word), F.lit(0)))
    # Products of two counts may pass 64 bits.
    here, before = F.col("count").cast("decimal(19,0)"), F.col("before").cast("decimal(19,0)")
    expected = F.col("total_tweets").cast("double") * F.col("before") / F.col("posts_before")
    rows = (
        words.join(totals.filter("posts_before > 0"), "time_slice")
        .filter(here * F.col("posts_before") > before * F.col("total_tweets"))
        .withColumn("expected", expected)
        .withColumn("score", (F.col("count") - F.col("expected")) / F.sqrt(F.col("expected") + 1))
    )
    ranked = top_per_group(rows, ["time_slice"], by_count("score", "word"), k)
    return ranked.select("time_slice", F.col("rank").cast("int"), "word", "count", "expected", "score")


def suggest_track_terms(posts: DataFrame, phrases: Sequence[str]) -> DataFrame:
    """Terms of the posts that match a tracked phrase: how many matching posts and how many posts at
    all have the term, and ``lift``, how much more frequent it is among the matching ones.

    A term counts once per post. Every post also counts under a null term, which gives the totals.
    """
    tokens = with_tokens(drop_malformed(posts), "_tokens")

    def judged(words):
        matches = F.coalesce(first_matching_phrase(words, phrases).isNotNull(), F.lit(False)).cast("int")
        found = F.filter(F.array_distinct(words), lambda w: w != "")
        return F.struct(matches.alias("matching"), F.concat(F.array(F.lit(None).cast("string")), found).alias("terms"))

    posts = tokens.select(F.explode(F.array(let(terms(F.col("_tokens")), judged))).alias("post"))
    rows = posts.select("post.matching", F.explode_outer("post.terms").alias("term"))
    counts = rows.groupBy("term").agg(F.sum("matching").alias("matching"), F.count(F.lit(1)).alias("posts"))
    counts = stored(counts.filter("matching > 0"), "term-counts")
    total = counts.filter(F.col("term").isNull()).first()
    if total is None:  # no post matches
        return counts.select("term", "matching", "posts", F.lit(None).cast("double").alias("lift"))
    lift = (F.col("matching") / F.lit(total.matching)) / (F.col("posts") / F.lit(total.posts))
    return counts.filter(F.col("term").isNotNull()).select("term", "matching", "posts", lift.alias("lift"))
