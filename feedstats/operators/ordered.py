"""Order-dependent values along a series, computed without putting a series in one task.

A series (one JVM, one metric of one JVM, ...) can hold a large share of all rows, so a
window partitioned only by the series key would sort that share in a single task. Here
the time axis is cut into buckets: each (key, bucket) is its own window partition, and
one small summary row per (key, bucket) carries what earlier buckets contribute. The
result equals the single-window computation exactly.

The ordering column must be unique within a key (aggregate repeats first); it may be a
struct, which orders field by field.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Default bucket length along the time axis.
BUCKET_SECONDS = 3600


def join_on_keys(left: DataFrame, right: DataFrame, keys: list[str], how: str = "left") -> DataFrame:
    """Join on ``keys`` treating null keys as equal (a null-keyed series is still a series)."""
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = None
    for k in keys:
        term = left[k].eqNullSafe(renamed[f"_r_{k}"])
        cond = term if cond is None else cond & term
    return left.join(renamed, cond, how).drop(*[f"_r_{k}" for k in keys])


def _bucket(ts: Column, seconds: int) -> Column:
    return F.floor(F.unix_micros(ts) / F.lit(seconds * 1_000_000))


def previous_row(
    df: DataFrame,
    keys: list[str],
    ts: str,
    order: Column,
    values: list[str],
    valid: Column | None = None,
    prefix: str = "prev_",
    bucket_seconds: int = BUCKET_SECONDS,
) -> DataFrame:
    """Add ``prev_<v>`` for each value: the latest earlier row's values (by ``order``).

    Only rows where ``valid`` holds are candidates (all rows by default); each row looks
    strictly before itself. ``ts`` (a timestamp) decides the bucket and must be
    non-decreasing in ``order``.
    """
    valid = F.lit(True) if valid is None else valid
    packed = F.when(valid, F.struct(order.alias("_o"), *[F.col(v) for v in values]))
    staged = df.withColumn("_b", _bucket(F.col(ts), bucket_seconds)).withColumn("_p", packed).withColumn(
        "_o", order
    )
    within = Window.partitionBy(*keys, "_b").orderBy("_o").rowsBetween(Window.unboundedPreceding, -1)
    staged = staged.withColumn("_in", F.last("_p", ignorenulls=True).over(within))

    # Summarised from the windowed rows, which are already partitioned by (keys, bucket).
    summary = staged.groupBy(*keys, "_b").agg(F.max("_p").alias("_last"))
    earlier = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.withColumn("_carry", F.last("_last", ignorenulls=True).over(earlier)).drop("_last")

    joined = join_on_keys(staged, summary, [*keys, "_b"])
    prev = F.coalesce(F.col("_in"), F.col("_carry"))
    for v in values:
        joined = joined.withColumn(prefix + v, prev[v])
    return joined.drop("_b", "_p", "_o", "_in", "_carry")


def max_before(
    df: DataFrame,
    keys: list[str],
    ts: str,
    value: str | list[str],
    out: str | list[str],
    bucket_seconds: int = BUCKET_SECONDS,
) -> DataFrame:
    """Add ``out`` = greatest ``value`` over rows of the key with strictly earlier ``ts``.

    Several value columns (with as many output names) are carried in the same pass.
    """
    values = [value] if isinstance(value, str) else list(value)
    outs = [out] if isinstance(out, str) else list(out)
    staged = df.withColumn("_b", _bucket(F.col(ts), bucket_seconds))
    within = Window.partitionBy(*keys, "_b").orderBy(ts).rowsBetween(Window.unboundedPreceding, -1)
    for v in values:
        staged = staged.withColumn(f"_in_{v}", F.max(v).over(within))
    summary = staged.groupBy(*keys, "_b").agg(*[F.max(v).alias(f"_top_{v}") for v in values])
    earlier = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    for v in values:
        summary = summary.withColumn(f"_carry_{v}", F.max(f"_top_{v}").over(earlier)).drop(f"_top_{v}")
    joined = join_on_keys(staged, summary, [*keys, "_b"])
    for v, o in zip(values, outs):
        joined = joined.withColumn(o, F.greatest(F.col(f"_in_{v}"), F.col(f"_carry_{v}")))
    return joined.drop("_b", *[f"_in_{v}" for v in values], *[f"_carry_{v}" for v in values])
