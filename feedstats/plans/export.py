"""Folded-profile export: one profile per JVM, per host and overall, named by scope.

Each scope's label comes from its first ``cpu.stats.size`` time (see
``metrics.label_scopes``). Points whose tags lack hostname or pid count only towards the
overall profile. Stacks are folded per scope in one grouping-sets pass over per-metric
sums, then filtered by a deny list and cut to whole counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedstats.functions.traces import decode_trace
from feedstats.operators import metrics as M
from feedstats.operators import traces as TR
from feedstats.operators.ordered import join_on_keys


def scoped_folds(points: DataFrame) -> DataFrame:
    """``(scope, hostname, pid, stack, total)`` for export: one grouping-sets pass in which
    points lacking hostname or pid count only towards the overall scope."""
    per_metric = (
        TR.select_traces(points)
        .filter(F.col("value").isNotNull())
        .groupBy(M.tag("hostname").alias("hostname"), M.tag("pid").alias("pid"), "metric")
        .agg(F.sum("value").alias("total"))
    )
    decoded = per_metric.select(
        "hostname", "pid", decode_trace(F.col("metric")).alias("stack"), "total",
        (F.col("hostname").isNotNull() & F.col("pid").isNotNull()).alias("complete"),
    )
    sets = decoded.groupingSets(
        [["stack", "complete", "hostname", "pid"], ["stack", "complete", "hostname"], ["stack"]],
        "stack", "complete", "hostname", "pid",
    ).agg(F.sum("total").alias("total"), F.grouping_id().alias("_g"))
    scope = (
        F.when((F.col("_g") == 0) & F.col("complete"), "jvm")
        .when((F.col("_g") == 1) & F.col("complete"), "host")
        .when(F.col("_g") == 7, "all")
    )
    return sets.withColumn("scope", scope).filter(F.col("scope").isNotNull()).select(
        "scope", "hostname", "pid", "stack", "total"
    )


def folded_profiles(points: DataFrame, excluded: Sequence[str] = ("java.lang.Thread.sleep",)) -> DataFrame:
    """``(label, stack, count)`` for every export scope."""
    labels = M.label_scopes(M.scope_starts(points))
    named = join_on_keys(scoped_folds(points), labels, ["scope", "hostname", "pid"], "inner")
    kept = TR.exclude_stacks(named, excluded)
    return TR.count_lines(kept).select("label", "stack", "count")


# DuckDB statement of the export rows over the raw ``metric_points`` table.
EXPORT_FOLDED_PROFILES_SQL = f"""
WITH d AS (SELECT tags['hostname'] AS h, tags['pid'] AS p, {TR.decode_sql('metric')} AS stack, value
           FROM ({TR.SELECTED_TRACES_SQL}) s WHERE value IS NOT NULL),
f AS (SELECT 'jvm' AS scope, h, p, stack, sum(value) AS total FROM d WHERE h IS NOT NULL AND p IS NOT NULL
      GROUP BY h, p, stack
      UNION ALL SELECT 'host', h, NULL, stack, sum(value) FROM d WHERE h IS NOT NULL AND p IS NOT NULL GROUP BY h, stack
      UNION ALL SELECT 'all', NULL, NULL, stack, sum(value) FROM d GROUP BY stack),
l AS ({M.LABEL_SCOPES_SQL})
SELECT l.label, f.stack, CAST(trunc(f.total) AS BIGINT) AS count
FROM f JOIN l ON f.scope = l.scope AND f.h IS NOT DISTINCT FROM l.hostname AND f.p IS NOT DISTINCT FROM l.pid
WHERE NOT contains(f.stack, 'java.lang.Thread.sleep')
"""
