"""Reports on authors and on how posts spread by retweets.

Rows are brought down to one per author and name, or per retweeting pair, before they are grouped
further, so that a very active author or a very popular post is a few rows per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedstats.functions.time import instant
from feedstats.session import new_output_dir

# Share of an author's score that is passed on to those they retweet.
PASSED_ON = 0.85
# Scores are done when no author's changes by more than this share in one step.
TOLERANCE = 1e-5
# Steps between two written tables of scores.
STEPS = 4


def author_renames(posts: DataFrame) -> DataFrame:
    """Authors with several screen names: user_id, names, first_name, last_name, total_count.

    First and last go by the posts' times; posts without a readable time only count. Of names at
    the same time, the first is the least and the last the greatest.
    """
    used = (
        posts.select(F.col("user.id").alias("user_id"), F.col("user.screen_name").alias("name"), instant(F.col("created_at")).alias("at"))
        .filter("user_id is not null and name is not null")
        .groupBy("user_id", "name")
        .agg(F.count(F.lit(1)).alias("rows"), F.min("at").alias("first"), F.max("at").alias("last"))
    )
    timed = F.col("first").isNotNull()
    return (
        used.groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("names"),
            F.min(F.when(timed, F.struct("first", "name")))["name"].alias("first_name"),
            F.max(F.when(timed, F.struct("last", "name")))["name"].alias("last_name"),
            F.sum("rows").alias("total_count"),
        )
        .filter("names > 1")
    )


def retweet_reach(posts: DataFrame) -> DataFrame:
    """One row per retweeted original: its retweets, who made them, and from when to when.

    Repeated deliveries of a retweet count once. ``reported`` is the greatest number of retweets
    that any copy of the original states.
    """
    original = F.col("retweeted_status")
    retweets = posts.filter(original["id"].isNotNull()).select(
        original["id"].alias("post_id"),
        F.struct(original["text"].alias("text"), original["user"]["screen_name"].alias("screen_name")).alias("copy"),
        "id",
        F.col("user.id").alias("user_id"),
        instant(F.col("created_at")).alias("at"),
        original["retweet_count"].alias("reported"),
    )
    return (
        retweets.groupBy("post_id")
        .agg(
            F.max("copy").alias("copy"),
            F.count_distinct("id").alias("retweets"),
            F.count_distinct("user_id").alias("retweeters"),
            F.min("at").alias("first_retweet"),
            F.max("at").alias("last_retweet"),
            F.max("reported").alias("reported"),
        )
        .select("post_id", "copy.screen_name", "copy.text", "retweets", "retweeters", "first_retweet", "last_retweet", "reported")
    )


def influential_authors(posts: DataFrame) -> DataFrame:
    """user_id, score, retweeted_by: authors score more when authors with a high score retweet them.

    An author passes 85 % of the score on to those they retweet, by number of posts. What authors
    pass on who retweet nobody goes to all alike. That only scales the scores, so they are
    computed without it and brought to a sum of 1 at the end.
    """
    spark = posts.sparkSession

    def kept(df: DataFrame, name: str) -> DataFrame:
        path = new_output_dir(spark, name)
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    pairs = (
        posts.select(F.col("user.id").alias("by"), F.col("retweeted_status.user.id").alias("of"), "id")
        .filter("by != of")
        .groupBy("by", "of")
        .agg(F.count_distinct("id").alias("posts"))
    )
    pairs = kept(pairs, "retweeting-pairs")
    made = pairs.groupBy("by").agg(F.sum("posts").alias("made"))
    links = kept(pairs.filter("posts > 0").join(made, "by").select("by", "of", (F.col("posts") / F.col("made")).alias("share")), "links")
    retweeted = pairs.groupBy(F.col("of").alias("user_id")).agg(F.count(F.lit(1)).alias("retweeted_by"))
    authors = pairs.select(F.col("by").alias("user_id")).distinct().join(retweeted, "user_id", "full")
    scores = kept(
        authors.select("user_id", F.coalesce("retweeted_by", F.lit(0)).alias("retweeted_by"), F.lit(1.0).alias("score")), "scores"
    )
    changing = not links.isEmpty()
    while changing:
        for _ in range(STEPS):
            passed = links.join(scores.select(F.col("user_id").alias("by"), "score"), "by")
            received = passed.groupBy(F.col("of").alias("user_id")).agg(F.sum(F.col("score") * F.col("share")).alias("received"))
            scores = scores.select("user_id", "retweeted_by", F.col("score").alias("before")).join(received, "user_id", "left")
            scores = scores.withColumn("score", 1 + PASSED_ON * F.coalesce("received", F.lit(0.0))).drop("received")
            last, scores = scores, scores.drop("before")
        scores = kept(last, "scores")
        changing = not scores.filter(F.abs(F.col("score") - F.col("before")) > TOLERANCE * F.col("score")).isEmpty()
    total = scores.agg(F.sum("score")).first()[0]
    return scores.select("user_id", (F.col("score") / F.lit(total)).alias("score"), "retweeted_by")
