"""Profiler metrics: gauge batches, snapshots, tags, series selection and dashboard views.

Points are a long table ``(metric, ts, value, tags map<string,string>)``. Tag lookups use
``try_element_at`` so a missing tag is null, never an error.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedstats.functions.tags import label_safe, prefix_tags, process_host, process_pid, utc_text
from feedstats.functions.text import let
from feedstats.operators.ordered import join_on_keys, max_before, previous_row

# Tag layout of the agent's metric prefix: two fixed parts, then the run's identity.
DEFAULT_MAPPING = "SKIP.SKIP.username.job.flow.stage.phase"
RUN_TAGS = ("username", "job", "flow", "stage", "phase")

# Pool fields, collector fields and the fixed class/finalization gauges of a snapshot.
POOL_FIELDS = ("init", "used", "committed", "max")
COLLECTOR_FIELDS = ("count", "time")
CLASS_GAUGES = (
    ("pending-finalization-count", "pending_finalization"),
    ("loaded-class-count", "loaded"),
    ("total-loaded-class-count", "total_loaded"),
    ("unloaded-class-count", "unloaded"),
)
CPU_CAP = 99.0


def tag(name: str) -> Column:
    return F.try_element_at(F.col("tags"), F.lit(name))


# -- gauge batches -------------------------------------------------------------------------

def expand_gauge_batches(batches: DataFrame) -> DataFrame:
    """One point per gauge of every batch, sharing its time, with process tags."""
    return batches.select(
        "ts",
        "prefix",
        "jvm",
        F.explode("gauges").alias("metric", "value"),
    ).select(
        "ts",
        "metric",
        F.concat_ws(".", "prefix", "metric").alias("flat_metric"),
        "value",
        process_pid(F.col("jvm")).alias("pid"),
        process_host(F.col("jvm")).alias("hostname"),
    )


def tag_gauge_points(batches: DataFrame) -> DataFrame:
    """Gauges as stored metric points when no tag mapping is given: the whole prefix is one tag."""
    jvm = F.col("jvm")
    tags = {"prefix": F.col("prefix"), "pid": process_pid(jvm), "hostname": process_host(jvm), "jvmName": jvm}
    pairs = F.create_map(*[x for name, value in tags.items() for x in (F.lit(name), value)])
    given = F.map_filter(pairs, lambda _, value: value.isNotNull())
    return batches.select("ts", given.alias("tags"), F.explode("gauges").alias("metric", "value")).select(
        "metric", "ts", "value", "tags"
    )


def tag_from_prefix(prefixes: DataFrame, mapping: str = DEFAULT_MAPPING) -> DataFrame:
    """Tags of every distinct prefix from the dotted mapping; unequal lengths are an error."""
    tags = prefix_tags(F.col("prefix"), mapping, list(RUN_TAGS))
    return prefixes.select("prefix").distinct().select("prefix", tags.alias("t")).select("prefix", "t.*")


def tag_processes(jvms: DataFrame) -> DataFrame:
    """``pid`` and ``hostname`` of every distinct process name (null included)."""
    return jvms.select("jvm").distinct().select(
        "jvm", process_pid(F.col("jvm")).alias("pid"), process_host(F.col("jvm")).alias("hostname")
    )


# -- snapshots -----------------------------------------------------------------------------

def _pool_metric(pool: Column, field: str) -> Column:
    name = F.regexp_replace(F.lower(pool["name"]), "\\s+", "-")
    return F.struct(
        F.concat_ws(".", pool["kind"], name, F.lit(field)).alias("metric"),
        pool[field].cast("double").alias("value"),
    )


def _collector_metric(collector: Column, field: str, source: str) -> Column:
    return F.struct(
        F.concat(F.lit("gc."), F.replace(collector["name"], F.lit(" "), F.lit("_")), F.lit("." + field)).alias("metric"),
        collector[source].cast("double").alias("value"),
    )


def collector_metric_name(name: Column, field: str) -> Column:
    return F.concat(F.lit("gc."), F.replace(name, F.lit(" "), F.lit("_")), F.lit("." + field))


def memory_gauges(snapshots: DataFrame) -> DataFrame:
    """``(jvm, ts, metric, value)`` of every memory snapshot (classes, pools, collectors)."""
    fixed = F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(c).cast("double").alias("value")) for m, c in CLASS_GAUGES
    ])
    pools = F.flatten(F.transform(
        F.coalesce(F.col("pools"), F.array()),
        lambda p: F.array(*[_pool_metric(p, f) for f in POOL_FIELDS]),
    ))
    collectors = F.flatten(F.transform(
        F.coalesce(F.col("collectors"), F.array()),
        lambda c: F.array(_collector_metric(c, "count", "count"), _collector_metric(c, "time", "time_ms")),
    ))
    return snapshots.select("jvm", "ts", F.inline(F.concat(fixed, pools, collectors)))


def cpu_gauges(snapshots: DataFrame) -> DataFrame:
    """``system.cpu.load`` per CPU snapshot and ``jvm.cpu.load`` where it is known."""
    pairs = F.array(
        F.struct(F.lit("system.cpu.load").alias("metric"), F.col("system_load").cast("double").alias("value")),
        F.when(
            F.col("process_load").isNotNull(),
            F.struct(F.lit("jvm.cpu.load").alias("metric"), F.col("process_load").cast("double").alias("value")),
        ),
    )
    return snapshots.select("jvm", "ts", F.inline(F.array_compact(pairs)))


def unpivot_snapshots(memory: DataFrame, cpu: DataFrame) -> DataFrame:
    """Memory and CPU snapshots as named gauges ``(jvm, ts, metric, value)``."""
    return memory_gauges(memory).unionByName(cpu_gauges(cpu))


def gc_runtime(memory: DataFrame) -> DataFrame:
    """GC time since the previous snapshot: cumulative time minus its highest earlier value.

    Exact repeats count once; earlier means strictly earlier ``ts`` of the same JVM and
    collector, and the highest earlier value starts at 0, so a falling counter (restart)
    gives a negative runtime.
    """
    rows = memory.select("jvm", "ts", F.inline(F.coalesce(F.col("collectors"), F.array()))).select(
        "jvm", "ts", F.col("name").alias("collector"), "time_ms"
    ).distinct()
    rows = rows.groupBy("jvm", "ts", "collector").agg(F.max("time_ms").alias("time_ms"))
    before = max_before(rows, ["jvm", "collector"], "ts", "time_ms", "_earlier")
    runtime = F.col("time_ms") - F.greatest(F.lit(0), F.coalesce(F.col("_earlier"), F.lit(0)))
    return before.select("jvm", "ts", "collector", "time_ms", runtime.cast("bigint").alias("runtime"))


def cpu_usage(cpu: DataFrame) -> DataFrame:
    """CPU usage in percent against the previous snapshot of the JVM, capped at 99.

    Exact repeats count once. A row needs a previous row whose uptime and CPU counters
    are both above 0; no elapsed uptime gives null. A counter reset yields whatever the
    formula gives.
    """
    rows = cpu.distinct()
    order = F.struct(*[F.col(c) for c in ("ts", "uptime_ms", "cpu_ns", "processors", "system_load", "process_load")])
    prev = previous_row(rows, ["jvm"], "ts", order, ["uptime_ms", "cpu_ns"])
    elapsed = F.col("uptime_ms") - F.col("prev_uptime_ms")
    ratio = (F.col("cpu_ns") - F.col("prev_cpu_ns")).cast("double") / (
        elapsed.cast("double") * F.lit(10000.0) * F.col("processors").cast("double")
    )
    usage = F.when(elapsed != 0, F.least(F.lit(CPU_CAP), ratio))
    eligible = (F.col("prev_uptime_ms") > 0) & (F.col("prev_cpu_ns") > 0)
    return prev.filter(eligible).select("jvm", "ts", usage.alias("usage"))


def snapshot_points(memory: DataFrame, cpu: DataFrame) -> DataFrame:
    """Named gauges plus GC runtime and CPU usage as ``(jvm, ts, metric, value)``."""
    gauges = unpivot_snapshots(memory, cpu)
    runtime = gc_runtime(memory).select(
        "jvm", "ts", collector_metric_name(F.col("collector"), "runtime").alias("metric"),
        F.col("runtime").cast("double").alias("value"),
    )
    usage = cpu_usage(cpu).filter(F.col("usage").isNotNull()).select(
        "jvm", "ts", F.lit("jvm.cpu.usage").alias("metric"), F.col("usage").alias("value")
    )
    return gauges.unionByName(runtime).unionByName(usage)


# -- stored points -------------------------------------------------------------------------

def select_series(
    points: DataFrame,
    pattern: str,
    tags: dict[str, str] | None = None,
    start=None,
    end=None,
    strip: str | None = None,
) -> DataFrame:
    """Points whose name matches ``pattern`` (anchored at the start) and whose tags equal
    every given value (a missing tag never matches), optionally within ``[start, end)``.
    Adds ``series`` = the name with ``strip`` (a regex prefix) removed."""
    anchored = pattern if pattern.startswith("^") else "^" + pattern
    cond = F.col("metric").rlike(anchored)
    for k, v in (tags or {}).items():
        cond = cond & F.coalesce(tag(k) == F.lit(v), F.lit(False))
    if start is not None:
        cond = cond & (F.col("ts") >= F.lit(start))
    if end is not None:
        cond = cond & (F.col("ts") < F.lit(end))
    out = points.filter(cond)
    strip = anchored if strip is None else strip
    return out.withColumn("series", F.regexp_replace(F.col("metric"), strip, ""))


def tag_values(points: DataFrame, name: str, metric_prefix: str | None = None) -> DataFrame:
    """Distinct non-null values of one tag, optionally among metrics with a prefix."""
    if metric_prefix:
        points = points.filter(F.col("metric").startswith(metric_prefix))
    return points.select(tag(name).alias("value")).filter(F.col("value").isNotNull()).distinct()


def scope_starts(points: DataFrame, metric: str = "cpu.stats.size") -> DataFrame:
    """First time per JVM (hostname, pid), per host and overall, in one grouping-sets pass."""
    rows = points.filter(F.col("metric") == metric).select(
        tag("hostname").alias("hostname"), tag("pid").alias("pid"), "ts"
    )
    rolled = rows.rollup("hostname", "pid").agg(F.min("ts").alias("first_ts"), F.grouping_id().alias("_g"))
    scope = F.when(F.col("_g") == 0, "jvm").when(F.col("_g") == 1, "host").otherwise("all")
    return rolled.select(scope.alias("scope"), "hostname", "pid", "first_ts")


def label_scopes(starts: DataFrame) -> DataFrame:
    """Export label of every scope: ``jvm_<t>_<host>_<pid>``, ``host_<t>_<host>``, ``all_<t>``."""
    t = F.regexp_replace(utc_text(F.col("first_ts"), "yyyy-MM-dd HH:mm:ss.SSS"), "[^0-9]+", "_")
    host = label_safe(F.col("hostname"), "None")
    pid = label_safe(F.col("pid"), "None")
    label = (
        F.when(F.col("scope") == "jvm", F.concat_ws("_", F.lit("jvm"), t, host, pid))
        .when(F.col("scope") == "host", F.concat_ws("_", F.lit("host"), t, host))
        .otherwise(F.concat_ws("_", F.lit("all"), t))
    )
    return starts.select("scope", "hostname", "pid", label.alias("label"))


def run_catalog(points: DataFrame, metric: str = "heap.total.max") -> DataFrame:
    """Distinct JVM names under each user, job, flow, stage and phase (ascending)."""
    rows = points.filter(F.col("metric") == metric).select(
        *[tag(t).alias(t) for t in RUN_TAGS], tag("jvmName").alias("jvm")
    ).distinct()
    return rows.groupBy(*RUN_TAGS).agg(F.array_sort(F.collect_set("jvm")).alias("jvms"))


PANEL_FIELDS = (
    "init", "used", "committed", "max", "count", "time", "runtime",
    "loaded", "total_loaded", "unloaded", "pending",
)
_POOL = "^(heap|nonheap)\\.(.+)\\.(init|used|committed|max)$"
_GC = "^gc\\.(.+)\\.(count|time|runtime)$"
_CLASS_FIELDS = {
    "loaded-class-count": "loaded",
    "total-loaded-class-count": "total_loaded",
    "unloaded-class-count": "unloaded",
}


def metric_panels(points: DataFrame) -> DataFrame:
    """Memory series arranged into dashboard panels, one row per (JVM, time, panel)."""
    m = F.col("metric")
    class_field = F.lit(None).cast("string")
    for metric, field in _CLASS_FIELDS.items():
        class_field = F.when(m == metric, F.lit(field)).otherwise(class_field)

    def classify(g: Column) -> Column:
        # g: the regex groups of the metric name ('' where a pattern does not match).
        panel = (
            F.when(g["kind"] != "", F.concat_ws(".", g["kind"], g["pool"]))
            .when(g["gc"] != "", F.concat(F.lit("gc."), g["gc"]))
            .when(class_field.isNotNull(), F.lit("classes"))
            .when(m == "pending-finalization-count", F.lit("finalization"))
        )
        field = (
            F.when(g["kind"] != "", g["pool_field"])
            .when(g["gc"] != "", g["gc_field"])
            .when(class_field.isNotNull(), class_field)
            .when(m == "pending-finalization-count", F.lit("pending"))
        )
        return F.struct(panel.alias("panel"), field.alias("field"))

    groups = F.struct(
        F.regexp_extract(m, _POOL, 1).alias("kind"),
        F.regexp_extract(m, _POOL, 2).alias("pool"),
        F.regexp_extract(m, _POOL, 3).alias("pool_field"),
        F.regexp_extract(m, _GC, 1).alias("gc"),
        F.regexp_extract(m, _GC, 2).alias("gc_field"),
    )
    rows = points.select(
        tag("jvmName").alias("jvm_name"), "ts", let(groups, classify).alias("p"), "value"
    ).select("jvm_name", "ts", "p.panel", "p.field", "value").filter(F.col("panel").isNotNull())
    wide = rows.groupBy("jvm_name", "ts", "panel").pivot("field", list(PANEL_FIELDS)).agg(F.max("value"))
    return wide.select("jvm_name", "ts", "panel", *[F.col(f).cast("double").alias(f) for f in PANEL_FIELDS])


def forward_fill(points: DataFrame, keys: Sequence[str] = ("metric", "jvm_name")) -> DataFrame:
    """Carry the last known value forward within each series, without a gap limit.

    ``filled`` is the value, or else the value of the latest strictly earlier point of
    the series with a value (the greatest if several share that time); leading nulls stay.
    """
    rows = points.select("metric", tag("jvmName").alias("jvm_name"), "ts", "value")
    per_ts = rows.groupBy(*keys, "ts").agg(F.max("value").alias("best"))
    prev = previous_row(per_ts, list(keys), "ts", F.col("ts"), ["best"], valid=F.col("best").isNotNull())
    joined = join_on_keys(rows, prev.select(*keys, "ts", "prev_best"), [*keys, "ts"])
    return joined.select(
        "metric", "jvm_name", "ts", "value", F.coalesce(F.col("value"), F.col("prev_best")).alias("filled")
    )


def series_scopes(points: DataFrame) -> DataFrame:
    """Each point under its export labels: ``jvm_<host>_<pid>``, ``host_<host>`` and ``all``."""
    host = tag("hostname")
    pid = tag("pid")
    labels = F.array_compact(F.array(
        F.when(host.isNotNull() & pid.isNotNull(),
               F.concat(F.lit("jvm_"), label_safe(host), F.lit("_"), label_safe(pid))),
        F.when(host.isNotNull(), F.concat(F.lit("host_"), label_safe(host))),
        F.lit("all"),
    ))
    return points.select(F.explode(labels).alias("label"), "metric", "ts", "value")


# -- DuckDB statements of the standard results over the raw tables ---------------------------

_PID_SQL = "CASE WHEN strpos(jvm, '@') > 1 THEN split_part(jvm, '@', 1) ELSE 'unknown' END"
_HOST_SQL = "CASE WHEN strpos(jvm, '@') > 1 THEN substr(jvm, strpos(jvm, '@') + 1) ELSE 'unknown' END"

EXPAND_GAUGE_BATCHES_SQL = f"""
WITH e AS (SELECT ts, prefix, jvm, unnest(map_entries(gauges)) AS kv FROM gauge_batches)
SELECT ts, kv.key AS metric, prefix || '.' || kv.key AS flat_metric, kv.value AS value,
       {_PID_SQL} AS pid, {_HOST_SQL} AS hostname
FROM e
"""

TAG_FROM_PREFIX_SQL = """
WITH p AS (SELECT DISTINCT prefix, string_split(prefix, '.') AS parts FROM gauge_batches)
SELECT prefix,
       CASE WHEN len(parts) = 7 THEN parts[3] END AS username,
       CASE WHEN len(parts) = 7 THEN parts[4] END AS job,
       CASE WHEN len(parts) = 7 THEN parts[5] END AS flow,
       CASE WHEN len(parts) = 7 THEN parts[6] END AS stage,
       CASE WHEN len(parts) = 7 THEN parts[7] END AS phase,
       len(parts) <> 7 AS error
FROM p
"""

TAG_PROCESSES_SQL = f"""
SELECT jvm, {_PID_SQL} AS pid, {_HOST_SQL} AS hostname FROM (SELECT DISTINCT jvm FROM gauge_batches)
"""

SELECT_SERIES_SQL = """
SELECT regexp_replace(metric, '^heap\\.total\\.', '') AS series, ts, value, tags['jvmName'] AS jvm_name
FROM metric_points
WHERE regexp_matches(metric, '^heap\\.total\\.') AND coalesce(tags['job'] = 'sessionize', false)
"""

TAG_VALUES_SQL = """
SELECT DISTINCT tags['jvmName'] AS value FROM metric_points
WHERE starts_with(metric, 'cpu.trace.') AND tags['jvmName'] IS NOT NULL
"""

SCOPE_STARTS_SQL = """
WITH r AS (SELECT tags['hostname'] AS h, tags['pid'] AS p, ts FROM metric_points
           WHERE metric = 'cpu.stats.size')
SELECT 'jvm' AS scope, h AS hostname, p AS pid, min(ts) AS first_ts FROM r GROUP BY h, p
UNION ALL SELECT 'host', h, NULL, min(ts) FROM r GROUP BY h
UNION ALL SELECT 'all', NULL, NULL, min(ts) FROM r
"""

LABEL_SCOPES_SQL = f"""
WITH s AS ({SCOPE_STARTS_SQL}),
t AS (
  SELECT scope, hostname, pid,
         regexp_replace(strftime(first_ts AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S.%g'), '[^0-9]+', '_', 'g') AS t,
         coalesce(regexp_replace(hostname, '[^A-Za-z0-9_.\\-]+', '_', 'g'), 'None') AS h,
         coalesce(regexp_replace(pid, '[^A-Za-z0-9_.\\-]+', '_', 'g'), 'None') AS p
  FROM s)
SELECT scope, hostname, pid,
       CASE scope WHEN 'jvm' THEN 'jvm_' || t || '_' || h || '_' || p
                  WHEN 'host' THEN 'host_' || t || '_' || h
                  ELSE 'all_' || t END AS label
FROM t
"""

RUN_CATALOG_SQL = """
SELECT tags['username'] AS username, tags['job'] AS job, tags['flow'] AS flow,
       tags['stage'] AS stage, tags['phase'] AS phase,
       list_sort(coalesce(list(DISTINCT tags['jvmName']) FILTER (WHERE tags['jvmName'] IS NOT NULL), [])) AS jvms
FROM metric_points WHERE metric = 'heap.total.max'
GROUP BY ALL
"""

METRIC_PANELS_SQL = """
WITH r AS (
  SELECT tags['jvmName'] AS jvm_name, ts, metric, value,
         regexp_extract(metric, '^(heap|nonheap)\\.(.+)\\.(init|used|committed|max)$', ['k', 'p', 'f']) AS pool,
         regexp_extract(metric, '^gc\\.(.+)\\.(count|time|runtime)$', ['n', 'f']) AS gc
  FROM metric_points),
f AS (
  SELECT jvm_name, ts, value,
         CASE WHEN pool.k <> '' THEN pool.k || '.' || pool.p
              WHEN gc.n <> '' THEN 'gc.' || gc.n
              WHEN metric IN ('loaded-class-count', 'total-loaded-class-count', 'unloaded-class-count') THEN 'classes'
              WHEN metric = 'pending-finalization-count' THEN 'finalization' END AS panel,
         CASE WHEN pool.k <> '' THEN pool.f
              WHEN gc.n <> '' THEN gc.f
              WHEN metric = 'loaded-class-count' THEN 'loaded'
              WHEN metric = 'total-loaded-class-count' THEN 'total_loaded'
              WHEN metric = 'unloaded-class-count' THEN 'unloaded'
              WHEN metric = 'pending-finalization-count' THEN 'pending' END AS field
  FROM r)
SELECT jvm_name, ts, panel,
       max(value) FILTER (WHERE field = 'init') AS init,
       max(value) FILTER (WHERE field = 'used') AS used,
       max(value) FILTER (WHERE field = 'committed') AS committed,
       max(value) FILTER (WHERE field = 'max') AS max,
       max(value) FILTER (WHERE field = 'count') AS count,
       max(value) FILTER (WHERE field = 'time') AS time,
       max(value) FILTER (WHERE field = 'runtime') AS runtime,
       max(value) FILTER (WHERE field = 'loaded') AS loaded,
       max(value) FILTER (WHERE field = 'total_loaded') AS total_loaded,
       max(value) FILTER (WHERE field = 'unloaded') AS unloaded,
       max(value) FILTER (WHERE field = 'pending') AS pending
FROM f WHERE panel IS NOT NULL
GROUP BY jvm_name, ts, panel
"""

FORWARD_FILL_SQL = """
WITH r AS (SELECT metric, tags['jvmName'] AS jvm_name, ts, value FROM metric_points),
b AS (SELECT metric, jvm_name, ts, max(value) AS best FROM r GROUP BY ALL),
p AS (SELECT metric, jvm_name, ts,
             last_value(best IGNORE NULLS) OVER (PARTITION BY metric, jvm_name ORDER BY ts
                                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
      FROM b)
SELECT r.metric, r.jvm_name, r.ts, r.value, coalesce(r.value, p.prev) AS filled
FROM r JOIN p ON r.metric = p.metric AND r.jvm_name IS NOT DISTINCT FROM p.jvm_name AND r.ts = p.ts
"""

GC_RUNTIME_SQL = """
WITH c AS (SELECT DISTINCT jvm, ts, x.name AS collector, x.time_ms AS time_ms
           FROM (SELECT jvm, ts, unnest(collectors) AS x FROM memory_snapshots)),
g AS (SELECT jvm, ts, collector, max(time_ms) AS time_ms FROM c GROUP BY ALL)
SELECT jvm, ts, collector, time_ms,
       CAST(time_ms - greatest(0, coalesce(max(time_ms) OVER (
            PARTITION BY jvm, collector ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)) AS BIGINT)
         AS runtime
FROM g
"""

CPU_USAGE_SQL = """
WITH d AS (SELECT DISTINCT * FROM cpu_snapshots),
l AS (SELECT *, lag(uptime_ms) OVER w AS pu, lag(cpu_ns) OVER w AS pc FROM d
      WINDOW w AS (PARTITION BY jvm ORDER BY ts, uptime_ms, cpu_ns, processors, system_load, process_load NULLS FIRST))
SELECT jvm, ts,
       CASE WHEN uptime_ms <> pu THEN least(99.0, CAST(cpu_ns - pc AS DOUBLE)
            / (CAST(uptime_ms - pu AS DOUBLE) * 10000.0 * processors)) END AS usage
FROM l WHERE pu > 0 AND pc > 0
"""

_POOL_ROWS_SQL = " UNION ALL ".join(
    f"SELECT jvm, ts, p.kind || '.' || regexp_replace(lower(p.name), '\\s+', '-', 'g') || '.{f}' AS metric, "
    f"CAST(p.{f} AS DOUBLE) AS value FROM (SELECT jvm, ts, unnest(pools) AS p FROM memory_snapshots)"
    for f in POOL_FIELDS
)

UNPIVOT_SNAPSHOTS_SQL = (
    " UNION ALL ".join(
        f"SELECT jvm, ts, '{m}' AS metric, CAST({c} AS DOUBLE) AS value FROM memory_snapshots"
        for m, c in CLASS_GAUGES
    )
    + " UNION ALL " + _POOL_ROWS_SQL
    + " UNION ALL SELECT jvm, ts, 'gc.' || replace(c.name, ' ', '_') || '.count', CAST(c.count AS DOUBLE)"
      " FROM (SELECT jvm, ts, unnest(collectors) AS c FROM memory_snapshots)"
    + " UNION ALL SELECT jvm, ts, 'gc.' || replace(c.name, ' ', '_') || '.time', CAST(c.time_ms AS DOUBLE)"
      " FROM (SELECT jvm, ts, unnest(collectors) AS c FROM memory_snapshots)"
    + " UNION ALL SELECT jvm, ts, 'system.cpu.load', system_load FROM cpu_snapshots"
    + " UNION ALL SELECT jvm, ts, 'jvm.cpu.load', process_load FROM cpu_snapshots WHERE process_load IS NOT NULL"
)

SNAPSHOT_GAUGE_POINTS_SQL = f"""
SELECT * FROM ({UNPIVOT_SNAPSHOTS_SQL})
UNION ALL
SELECT jvm, ts, 'gc.' || replace(collector, ' ', '_') || '.runtime', CAST(runtime AS DOUBLE) FROM ({GC_RUNTIME_SQL})
UNION ALL
SELECT jvm, ts, 'jvm.cpu.usage', usage FROM ({CPU_USAGE_SQL}) WHERE usage IS NOT NULL
"""

EXPORT_SERIES_SQL = """
WITH p AS (SELECT metric, ts, value,
                  regexp_replace(tags['hostname'], '[^A-Za-z0-9_.\\-]+', '_', 'g') AS h,
                  regexp_replace(tags['pid'], '[^A-Za-z0-9_.\\-]+', '_', 'g') AS pid
           FROM metric_points WHERE starts_with(metric, 'heap.total.') AND value IS NOT NULL)
SELECT 'jvm_' || h || '_' || pid AS label, metric, ts, value FROM p WHERE h IS NOT NULL AND pid IS NOT NULL
UNION ALL SELECT 'host_' || h, metric, ts, value FROM p WHERE h IS NOT NULL
UNION ALL SELECT 'all', metric, ts, value FROM p
"""
