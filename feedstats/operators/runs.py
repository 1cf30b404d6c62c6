"""Reports on profiled runs and jobs, from stored metric points.

A run is told by its tags (user, job, flow, stage and phase). Values are summed per metric name
before names are decoded, so each name is decoded once per run or job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedstats.functions.traces import decode_trace, plain_trace
from feedstats.operators.metrics import RUN_TAGS, tag
from feedstats.operators.traces import select_traces


def _sums(points: DataFrame, tags: tuple[str, ...]) -> DataFrame:
    """Values of every trace metric, summed by tags; ``start`` is the least time."""
    traces = select_traces(points).filter("value is not null")
    return traces.groupBy(*[tag(t).alias(t) for t in tags], "metric").agg(
        F.sum("value").alias("value"), F.min("ts").alias("start")
    )


def run_flame_data(points: DataFrame) -> DataFrame:
    """The five tags of every run, stack (with plain line numbers) and samples, summed over JVMs."""
    stacks = _sums(points, RUN_TAGS).select(*RUN_TAGS, plain_trace(F.col("metric")).alias("stack"), "value")
    return stacks.groupBy(*RUN_TAGS, "stack").agg(F.floor(F.sum("value") + 0.5).cast("long").alias("samples"))


def job_hot_methods(points: DataFrame) -> DataFrame:
    """Samples per job and method: in the method itself, in all it calls, and as percent of the job.

    Lines of one method are merged, and a stack counts once however often a method recurs in it.
    """
    frames = F.split(decode_trace(F.col("metric")), ";", -1)
    stacks = _sums(points, ("username", "job")).select(
        "username", "job", "value", F.transform(frames, lambda f: F.regexp_replace(f, r"(?s):[^:]*\z", "")).alias("methods")
    )
    top = F.element_at("methods", -1)
    spent = stacks.select("username", "job", "value", top.alias("top"), F.explode(F.array_distinct("methods")).alias("method"))
    methods = spent.groupBy("username", "job", "method").agg(
        F.sum(F.when(F.col("method") == F.col("top"), F.col("value")).otherwise(0.0)).alias("self"),
        F.sum("value").alias("total"),
    )
    # Every stack ends in one method, so a job's values are the sum of these.
    whole = F.sum("self").over(Window.partitionBy("username", "job"))
    return methods.withColumn("percent", F.try_divide(100.0 * F.col("total"), whole))


def diff_latest_runs(points: DataFrame) -> DataFrame:
    """Stacks of each job's latest run beside those of the run before, 0 where one lacks a stack.

    A run is a flow of a user's job; the one that started last is the latest. Jobs with a single
    run are left out.
    """
    job = ["username", "job"]
    sums = _sums(points, ("username", "job", "flow")).filter("username is not null and job is not null and flow is not null")
    latest = Window.partitionBy(*job).orderBy(F.desc("start"), F.desc("flow"))
    runs = sums.groupBy(*job, "flow").agg(F.min("start").alias("start")).withColumn("place", F.row_number().over(latest))
    pairs = (
        runs.filter("place <= 2")
        .groupBy(*job)
        .agg(
            F.max(F.when(F.col("place") == 2, F.col("flow"))).alias("before_flow"),
            F.max(F.when(F.col("place") == 1, F.col("flow"))).alias("after_flow"),
        )
        .filter("before_flow is not null")
    )
    stacks = sums.join(pairs, job).filter("flow = before_flow or flow = after_flow")

    def of(flow: str) -> F.Column:
        return F.sum(F.when(F.col("flow") == F.col(f"{flow}_flow"), F.col("value")).otherwise(0.0)).alias(flow)

    return stacks.groupBy(*job, "before_flow", "after_flow", decode_trace(F.col("metric")).alias("stack")).agg(
        of("before"), of("after")
    )


def diff_lines(diff: DataFrame) -> DataFrame:
    """The rows of ``diff_latest_runs`` as label (user/job), stack and both counts as text."""
    counts = [F.col(side).cast("decimal(38, 6)").cast("string") for side in ("before", "after")]
    return diff.select(F.concat_ws("/", "username", "job").alias("label"), "stack", F.concat_ws(" ", *counts).alias("count"))


def run_resources(points: DataFrame) -> DataFrame:
    """What each run needed: JVMs, time span, heap peak and limit, GC time and mean CPU load.

    A figure that no point gives is null.
    """
    metric = F.col("metric")

    def value(test: F.Column) -> F.Column:
        return F.when(test, F.col("value"))

    return points.groupBy(*[tag(t).alias(t) for t in RUN_TAGS]).agg(
        F.count_distinct(tag("jvmName")).alias("jvms"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.max(value(metric == "heap.total.used")).alias("heap_peak"),
        F.max(value(metric == "heap.total.max")).alias("heap_limit"),
        F.sum(value(metric.rlike(r"(?s)\Agc\..+\.runtime\z"))).alias("gc_ms"),
        F.avg(value(metric == "jvm.cpu.load")).alias("cpu_load"),
    )
