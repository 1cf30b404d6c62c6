"""Long histories: stored points condensed to days, and heaps that keep filling up."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedstats.functions.tags import utc_text
from feedstats.operators.ordered import max_before, previous_row


def roll_up_metrics(points: DataFrame) -> DataFrame:
    """One row per series and UTC day: how many values, their sum, extremes and the last one.

    A series is a metric name with a set of tags, in whatever order they stand. Null values are
    ignored; of several last values at one time the greatest counts.
    """
    rows = points.filter(F.col("value").isNotNull()).select(
        "metric",
        F.array_sort(F.map_entries("tags")).alias("tags"),
        utc_text(F.col("ts"), "yyyy-MM-dd").cast("date").alias("day"),
        "ts",
        "value",
    )
    days = rows.groupBy("metric", "tags", "day").agg(
        F.count("value").alias("points"),
        F.sum("value").alias("total"),
        F.min("value").alias("least"),
        F.max("value").alias("greatest"),
        F.max(F.struct("ts", "value"))["value"].alias("last"),
    )
    return days.withColumn("tags", F.map_from_entries("tags"))


def _heap(field: str) -> Column:
    """A field of the pool that stands for the whole heap."""
    total = F.filter("pools", lambda p: (p["kind"] == "heap") & (p["name"] == "total"))
    return F.array_max(F.transform(total, lambda p: p[field]))


def memory_leaks(memory: DataFrame) -> DataFrame:
    """One row per life of a JVM, from start to restart: how fast its heap grows, in bytes per second,
    and the seconds until the limit is reached at that rate, counted from the life's last snapshot.

    A JVM has restarted where its collectors have run fewer times than before. Growth is the slope of
    the least-squares line through the used heap. Lives with a single known size have no row, and
    there are no seconds without a limit or growth.
    """
    runs = F.aggregate(
        F.coalesce("collectors", F.array()), F.lit(0).cast("long"), lambda n, c: n + F.coalesce(c["count"], F.lit(0))
    )
    snapshots = memory.groupBy("jvm", "ts").agg(
        F.max(_heap("used")).alias("used"), F.max(_heap("max")).alias("limit"), F.max(runs).alias("runs")
    )
    marked = previous_row(snapshots, ["jvm"], "ts", F.col("ts"), ["runs"])
    marked = marked.withColumn("restart", F.when(F.col("runs") < F.col("prev_runs"), F.col("ts")))
    lives = max_before(marked, ["jvm"], "ts", "restart", "started")
    known = F.col("used").isNotNull()
    # Times are counted from a day of the same decade, which leaves doubles their microseconds.
    at = (F.unix_micros("ts") - F.lit(1_750_000_000_000_000)) / 1e6
    lines = lives.groupBy("jvm", F.coalesce("restart", "started").alias("life")).agg(
        F.min(F.when(known, F.col("ts"))).alias("life_start"),
        F.max(F.when(known, F.col("ts"))).alias("life_end"),
        F.count("used").alias("points"),
        F.regr_slope("used", at).alias("growth"),
        F.max(F.when(F.col("limit") > 0, F.col("limit"))).alias("heap_limit"),
        F.avg("used").alias("mean"),
        F.avg(F.when(known, at)).alias("middle"),
        F.max(F.when(known, at)).alias("end"),
    )
    used_at_end = F.col("mean") + F.col("growth") * (F.col("end") - F.col("middle"))
    left = F.when(F.col("growth") > 0, F.try_divide(F.col("heap_limit") - used_at_end, F.col("growth")))
    return lines.filter("points > 1").select(
        "jvm", "life_start", "life_end", "points", "growth", "heap_limit", left.alias("seconds_left")
    )
