"""Continuous profiling jobs: per-second trace counts and counter rates.

``stream_trace_counts`` is an event-time windowed count with a watermark, in append mode:
each one-second window is written once, when the watermark passes its end. At shutdown
the windows still open are read from the query's state store (Spark's state reader) and
written as the final flush; a later restart that closes those windows writes them to the
main output, and readers take flush rows only for windows the main output lacks.

``stream_counter_rates`` carries, per JVM (CPU) and per JVM and collector (GC), the last accepted
counters from batch to batch in a small table. Within a batch, rows are taken in table order (file,
then row index) and compared piece by piece, so that a busy JVM is spread over many tasks. Snapshots
arrive far out of time order across JVMs, so idleness is measured on arrival: counters of a key for
which no row has arrived for ``IDLE_TIMEOUT_MS`` are forgotten.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedstats.operators.metrics import CPU_CAP
from feedstats.operators.ordered import join_on_keys, max_before, previous_row
from feedstats.operators.samples import kept_samples, with_trace
from feedstats.streaming.changelog import last_batch, table_as_of, write_batch
from feedstats.streaming.sources import run_available

LATENESS = "15 minutes"
PERIOD = "1 second"
IDLE_TIMEOUT_MS = 24 * 3600 * 1000
# Rows of one file that are compared within one task at most.
PIECE_ROWS = 100_000


# -- per-second trace counts -----------------------------------------------------------------

def trace_count_stream(samples: DataFrame, lateness: str = LATENESS, period: str = PERIOD) -> DataFrame:
    kept = with_trace(kept_samples(samples)).withWatermark("ts", lateness)
    counts = kept.groupBy(F.window("ts", period).alias("window"), "jvm", "trace").count()
    return counts.select("jvm", F.col("window")["start"].alias("window_start"), "trace", "count")


def stream_trace_counts(
    samples: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    lateness: str = LATENESS,
    period: str = PERIOD,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the windowed count; closed windows go to ``out_dir/closed``."""
    writer = (
        trace_count_stream(samples, lateness, period).writeStream.format("parquet")
        .option("path", f"{out_dir}/closed")
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def flush_open_windows(spark: SparkSession, out_dir: str, checkpoint_dir: str) -> None:
    """Write the windows still held in the query's state as the shutdown flush."""
    batch = last_batch(spark, checkpoint_dir)
    if batch is None:
        return
    state = spark.read.format("statestore").load(checkpoint_dir)
    open_windows = state.select(
        F.col("key")["jvm"].alias("jvm"),
        F.col("key")["window"]["start"].alias("window_start"),
        F.col("key")["trace"].alias("trace"),
        F.col("value")["count"].alias("count"),
    )
    open_windows.write.mode("overwrite").parquet(f"{out_dir}/flush/batch={batch}")


def read_trace_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Closed windows plus the latest flush's windows that were never closed."""
    closed = spark.read.parquet(f"{out_dir}/closed")
    try:
        flushes = spark.read.parquet(f"{out_dir}/flush")
    except AnalysisException:
        return closed  # no shutdown flush was written (no batch committed windows)
    latest = flushes.agg(F.max("batch").alias("batch"))
    flush = flushes.join(latest, "batch").drop("batch")
    keys = ["jvm", "window_start", "trace"]
    missing = join_on_keys(flush, closed.select(*keys), keys, "left_anti")
    return closed.unionByName(missing)


def run_trace_counts(spark: SparkSession, query: StreamingQuery, out_dir: str, checkpoint_dir: str) -> None:
    """Run to the end of the available input, then flush the open windows."""
    run_available(query)
    flush_open_windows(spark, out_dir, checkpoint_dir)


# -- counter rates ---------------------------------------------------------------------------

RATE_COLUMNS = "kind string, jvm string, collector string, ts timestamp, value double"
KEYS = ["kind", "jvm", "collector"]
COUNTERS = (
    "kind string, jvm string, collector string, last_ts timestamp, last_a long, last_b long, best long, arrival_ms long"
)


def _position(piece_rows: int) -> list[Column]:
    meta = F.col("_metadata")
    piece = F.floor(meta["row_index"] / piece_rows)
    return [
        F.struct(meta["file_modification_time"], meta["file_name"], piece).alias("_piece"),
        meta["row_index"].alias("_pos"),
        F.unix_millis(F.current_timestamp()).alias("_now"),
    ]


def counter_rows(cpu: DataFrame, memory: DataFrame, piece_rows: int = PIECE_ROWS) -> DataFrame:
    """CPU and GC counters in one shape, keyed by (kind, jvm, collector), with their place in the
    tables and the arrival time of their batch. Rows without a time are left out."""
    place = _position(piece_rows)
    cpu_rows = cpu.select(
        F.lit("cpu_usage").alias("kind"), "jvm", F.lit(None).cast("string").alias("collector"), "ts",
        F.col("uptime_ms").cast("long").alias("a"), F.col("cpu_ns").cast("long").alias("b"),
        F.col("processors").cast("long").alias("c"), *place, F.lit(0).alias("_at"),
    )
    gc_rows = memory.select("jvm", "ts", *place, F.posexplode("collectors").alias("_at", "g")).select(
        F.lit("gc_runtime").alias("kind"), "jvm", F.col("g")["name"].alias("collector"), "ts",
        F.col("g")["time_ms"].cast("long").alias("a"), F.lit(None).cast("long").alias("b"),
        F.lit(None).cast("long").alias("c"), "_piece", "_pos", "_now", "_at",
    )
    return cpu_rows.unionByName(gc_rows).filter(F.col("ts").isNotNull())


def mark_newer(rows: DataFrame, counters: DataFrame) -> DataFrame:
    """Add the carried counters of each row's key, and ``newer``: whether the row is later than all
    rows of its key before it. Each piece of a file is looked through by itself and takes the
    greatest time of the pieces before it from one row per piece."""
    before = Window.unboundedPreceding, -1
    within = Window.partitionBy(*KEYS, "_piece").orderBy("_pos", "_at").rowsBetween(*before)
    pieces = rows.groupBy(*KEYS, "_piece").agg(F.max("ts").alias("_top"))
    earlier = F.max("_top").over(Window.partitionBy(*KEYS).orderBy("_piece").rowsBetween(*before))
    pieces = pieces.select(*KEYS, "_piece", earlier.alias("_earlier"))
    rows = join_on_keys(rows.withColumn("_within", F.max("ts").over(within)), pieces, [*KEYS, "_piece"])
    newest = F.greatest("_within", "_earlier", "last_ts")
    rows = join_on_keys(rows, counters, KEYS)
    return rows.withColumn("newer", newest.isNull() | (F.col("ts") > newest)).drop("_within", "_earlier")


def counter_rates(marked: DataFrame) -> DataFrame:
    """CPU usage and GC runtime of the newer rows, whose times only grow within a key.

    CPU usage has no row while the previous counters are missing or zero, and no value without
    elapsed time or processors. A missing GC total gives no value and changes nothing.
    """
    newer = marked.filter("newer")
    cpu = previous_row(newer.filter(F.col("kind") == "cpu_usage"), KEYS, "ts", F.col("ts"), ["ts", "a", "b"])
    first = F.col("prev_ts").isNull()
    uptime, busy = (F.when(first, F.col(f"last_{c}")).otherwise(F.col(f"prev_{c}")) for c in "ab")
    share = F.try_divide(
        (F.col("b") - busy).cast("double"), (F.col("a") - uptime).cast("double") * F.lit(10000.0) * F.col("c")
    )
    usage = F.when(share.isNotNull(), F.least(F.lit(CPU_CAP).cast("double"), share))
    gc = max_before(newer.filter(F.col("kind") == "gc_runtime"), KEYS, "ts", "a", "_most")
    runtime = (F.col("a") - F.greatest(F.lit(0), "best", "_most")).cast("double")
    return cpu.filter((uptime > 0) & (busy > 0)).select(*KEYS, "ts", usage.alias("value")).unionByName(
        gc.select(*KEYS, "ts", runtime.alias("value"))
    )


def next_counters(marked: DataFrame) -> DataFrame:
    """What later batches need to know of every key in this one."""
    newer = F.col("newer")
    last = F.max_by(F.struct("ts", "a", "b"), F.when(newer, F.col("ts")))
    kept = F.struct(F.max("last_ts").alias("ts"), F.max("last_a").alias("a"), F.max("last_b").alias("b"))
    best = F.greatest(F.max(F.when(newer, F.col("a"))), F.max("best"))
    keys = marked.groupBy(*KEYS).agg(F.coalesce(last, kept).alias("l"), best.alias("best"), F.max("_now").alias("arrival_ms"))
    return keys.select(*KEYS, F.col("l.ts").alias("last_ts"), F.col("l.a").alias("last_a"), F.col("l.b").alias("last_b"), "best", "arrival_ms")


def stream_counter_rates(
    cpu: DataFrame,
    memory: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    piece_rows: int = PIECE_ROWS,
    idle_timeout_ms: int = IDLE_TIMEOUT_MS,
) -> StreamingQuery:
    """Start computing CPU usage and GC runtime continuously into ``out_dir``, one folder per batch."""
    log = f"{checkpoint_dir}/counters"

    def publish(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        arrived = batch.select("_now").first()
        alive = F.col("arrival_ms") >= (arrived[0] if arrived else 0) - idle_timeout_ms
        counters = table_as_of(spark, log, batch_id - 1, COUNTERS, KEYS).filter(alive)
        marked = mark_newer(batch, counters).persist()
        counter_rates(marked).write.mode("overwrite").parquet(f"{out_dir}/batch={batch_id}")
        write_batch(next_counters(marked), log, batch_id, COUNTERS, KEYS, keep=alive)
        marked.unpersist()

    writer = (
        counter_rows(cpu, memory, piece_rows).writeStream.option("checkpointLocation", checkpoint_dir)
        .foreachBatch(publish)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
