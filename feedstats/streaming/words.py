"""Word counts per time slice, kept up to date as archived posts arrive.

One stateful aggregation counts ``(time_slice, word)`` pairs; each post also contributes
one pair with a null word, whose count is the slice's post total, so a single aggregation
carries both figures. There is no watermark: a late post updates its own slice however
late it is, so state holds every (slice, word) seen. Update mode writes the changed
counts of every micro-batch; the current value of a key is its row from the latest batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedstats.operators.posts import assign_time_slices, post_tokens
from feedstats.streaming.changelog import WHOLE_EVERY, last_batch, table_as_of, write_batch

SLICE_HOURS = 6
COUNTS = "time_slice string, word string, count long"
KEYS = ["time_slice", "word"]


def slice_pairs(posts: DataFrame, hours: int = SLICE_HOURS) -> DataFrame:
    """One row per token and one per post (null word), with the post's slice."""
    tokens = assign_time_slices(post_tokens(posts), hours).filter(F.col("time_slice").isNotNull())
    words = F.concat(F.array(F.lit(None).cast("string")), F.col("tokens"))
    return tokens.select("time_slice", F.explode_outer(words).alias("word"))


def stream_words_by_slice(
    posts: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    hours: int = SLICE_HOURS,
    available_now: bool = True,
    whole_every: int = WHOLE_EVERY,
) -> StreamingQuery:
    """Start the running counts, kept in ``out_dir``; all of them are written every ``whole_every``
    micro-batches."""
    counts = slice_pairs(posts, hours).groupBy(*KEYS).agg(F.count(F.lit(1)).alias("count"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, out_dir, batch_id, COUNTS, KEYS, whole_every)

    writer = (
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(publish)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def current_words_by_slice(
    spark: SparkSession, out_dir: str, checkpoint_dir: str, whole_every: int = WHOLE_EVERY
) -> DataFrame:
    """``(time_slice, word, count, total_tweets)`` as of the last committed micro-batch."""
    latest = table_as_of(spark, out_dir, last_batch(spark, checkpoint_dir), COUNTS, KEYS, whole_every)
    totals = latest.filter(F.col("word").isNull()).select("time_slice", F.col("count").alias("total_tweets"))
    words = latest.filter(F.col("word").isNotNull())
    return words.join(totals, "time_slice").select("time_slice", "word", "count", "total_tweets")
