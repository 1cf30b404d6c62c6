"""Frame tables of folded profiles: totals, intervals, shares, diffs, searches and trees.

A folded profile is a set of rows ``(profile, frames array<string> root first, samples,
baseline)``. A *path* is a non-empty prefix of some stack; the root is the empty path.
Repeated stacks are summed before anything else. Paths are counted under numbers, and their
frames are put in once per path (see ``per_path``).

Interval starts need a running total over each profile's stacks in sorted order. Rather
than sorting a profile inside one task, stacks are range-partitioned by
``(profile, frames)``; each partition computes local running totals and one small row per
(profile, partition) carries the totals of earlier partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedstats.operators.ordered import join_on_keys
from feedstats.session import new_output_dir

# A line ends in one white-space character and a count, optionally with a fraction.
_COUNTED = r"(?s)^(.*)\s(\d+(?:\.\d*)?)\z"
MIN_SHARE = 0.1 / 1180


# -- reading and writing ---------------------------------------------------------------------

def parse_folded(lines: DataFrame) -> DataFrame:
    """Every line with ``valid``, ``frames``, ``samples`` and ``baseline`` parsed out."""
    line = F.col("line")
    valid = F.coalesce(line.rlike(_COUNTED), F.lit(False))
    head = F.regexp_extract(line, _COUNTED, 1)
    last = F.regexp_extract(line, _COUNTED, 2).cast("double")
    two = F.coalesce(head.rlike(_COUNTED), F.lit(False))
    stack = F.when(two, F.regexp_extract(head, _COUNTED, 1)).otherwise(head)
    baseline = F.when(two, F.regexp_extract(head, _COUNTED, 2).cast("double"))
    stack = F.translate(stack, "<>", "()")
    stack = F.regexp_replace(stack, ";+\\z", "")
    frames = F.when(stack == "", F.array().cast("array<string>")).otherwise(F.split(stack, ";", -1))
    return lines.select(
        "profile",
        valid.alias("valid"),
        F.when(valid, frames).alias("frames"),
        F.when(valid, last).alias("samples"),
        F.when(valid, baseline).alias("baseline"),
    )


def read_folded_stacks(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(stacks, invalid)``: parsed rows and the number of invalid lines per profile."""
    parsed = parse_folded(lines)
    stacks = parsed.filter("valid").select("profile", "frames", "samples", "baseline")
    invalid = parsed.groupBy("profile").agg(F.count_if(~F.col("valid")).alias("invalid_lines"))
    return stacks, invalid


def write_folded(rows: DataFrame, path: str, label: str = "label", mode: str = "error") -> None:
    """Write ``stack count`` lines sorted by stack, one text output folder per label.

    Rows are range-partitioned by (label, stack): a large label is written by several
    tasks whose part files, in name order, keep the stack order. The rows are kept while
    the range bounds are sampled, so they are computed once.
    """
    n = rows.sparkSession.sparkContext.defaultParallelism
    kept = rows.select(label, "stack", "count").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        lines = kept.select(label, "stack", F.concat_ws(" ", "stack", F.col("count").cast("string")).alias("line"))
        (
            lines.repartitionByRange(n, label, "stack")
            .sortWithinPartitions(label, "stack")
            .select(label, "line")
            .write.mode(mode)
            .partitionBy(label)
            .text(path)
        )
    finally:
        kept.unpersist()


def read_folded(spark, path: str, label: str = "label") -> DataFrame:
    """``(label, stack, count)`` from folders written by ``write_folded``; no rows if it had none to write."""
    if label not in spark.read.text(path).columns:
        return spark.createDataFrame([], f"{label} string, stack string, count bigint")
    lines = spark.read.schema(f"value string, {label} string").text(path)
    pattern = "^(.*) (-?[0-9]+)$"
    return lines.select(
        label,
        F.regexp_extract("value", pattern, 1).alias("stack"),
        F.regexp_extract("value", pattern, 2).cast("bigint").alias("count"),
    )


# -- frame tables ----------------------------------------------------------------------------

def merged_stacks(stacks: DataFrame, value: str = "samples") -> DataFrame:
    """Repeated stacks of a profile summed into one row."""
    return stacks.groupBy("profile", "frames").agg(F.sum(value).alias(value))


def _nodes(frames: Column) -> Column:
    """A 128-bit hash for every non-empty prefix of a stack, each made from the one before."""

    def longer(nodes: Column, frame: Column) -> Column:
        last = F.try_element_at(nodes, F.lit(-1))
        halves = [F.xxhash64(F.lit(seed), last[name], frame).alias(name) for seed, name in enumerate(("first", "second"))]
        return F.array_append(nodes, F.struct(*halves))

    return F.aggregate(frames, F.array().cast("array<struct<first: bigint, second: bigint>>"), longer)


def per_path(stacks: DataFrame, *totals: Column) -> DataFrame:
    """profile, path and ``totals`` over the stacks that begin with the path, for every non-empty path.

    ``stacks`` has no stack of a profile twice. Totals may use its columns, but frames, and ``ends``,
    whether the path is the whole stack. Between tasks a path is only a number, so a stack sends rows
    of one size however deep it is; the frames are cut from one of its stacks afterwards, once per path.
    """
    nodes = stacks.withColumn("_nodes", _nodes(F.col("frames"))).withColumn("_stack", F.try_element_at("_nodes", F.lit(-1)))
    prefixes = nodes.drop("frames", "_nodes").columns
    prefixes = nodes.select(*prefixes, F.posexplode("_nodes").alias("_above", "_node"))
    paths = (
        prefixes.withColumn("ends", F.col("_node") == F.col("_stack"))
        .groupBy("profile", "_node")
        .agg(F.min("_stack").alias("_stack"), (F.min("_above") + 1).alias("_depth"), *totals)
        .drop("_node")
    )
    whole = join_on_keys(paths, nodes.select("profile", "_stack", "frames"), ["profile", "_stack"], "inner")
    return whole.withColumn("path", F.slice("frames", F.lit(1), F.col("_depth"))).drop("_stack", "_depth", "frames")


def frame_totals(stacks: DataFrame) -> DataFrame:
    """Inclusive samples per path of each profile, plus the root ``[]`` at depth 0."""
    merged = merged_stacks(stacks)
    paths = per_path(merged, F.sum("samples").alias("samples"))
    root = merged.groupBy("profile").agg(F.sum("samples").alias("samples")).select(
        "profile", F.array().cast("array<string>").alias("path"), "samples"
    )
    return paths.unionByName(root).select(
        "profile", "path", F.size("path").cast("int").alias("depth"), "samples"
    )


def callers_frame_totals(stacks: DataFrame) -> DataFrame:
    """Frame totals of the stacks reversed (leaf first): the callers view."""
    return frame_totals(stacks.withColumn("frames", F.reverse("frames")))


def stack_offsets(merged: DataFrame, partitions: int | None = None) -> DataFrame:
    """``start`` of every merged stack: samples of the profile's stacks sorted before it.

    The stacks are written with the number of their range, since the sums within ranges and those
    of whole ranges have to come from the same division into ranges.
    """
    spark = merged.sparkSession
    by = ("profile", "frames")
    ranged = merged.repartitionByRange(partitions, *by) if partitions else merged.repartitionByRange(*by)
    ranged = ranged.withColumn("_part", F.spark_partition_id())
    path = new_output_dir(spark, "stack-ranges")
    ranged.write.parquet(path)
    ranged = spark.read.schema(ranged.schema).parquet(path)
    local = Window.partitionBy("profile", "_part").orderBy("frames").rowsBetween(Window.unboundedPreceding, -1)
    ranged = ranged.withColumn("_local", F.coalesce(F.sum("samples").over(local), F.lit(0.0)))
    parts = ranged.groupBy("profile", "_part").agg(F.sum("samples").alias("_part_total"))
    earlier = Window.partitionBy("profile").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("_offset", F.coalesce(F.sum("_part_total").over(earlier), F.lit(0.0)))
    joined = join_on_keys(ranged, parts.select("profile", "_part", "_offset"), ["profile", "_part"])
    return joined.select("profile", "frames", "samples", (F.col("_local") + F.col("_offset")).alias("start"))


def frame_intervals(stacks: DataFrame) -> DataFrame:
    """``[start, end)`` of every path: the span of the sorted stacks beginning with it."""
    placed = stack_offsets(merged_stacks(stacks)).withColumn("end", F.col("start") + F.col("samples"))
    paths = per_path(placed, F.min("start").alias("start"), F.max("end").alias("end"))
    root = placed.groupBy("profile").agg(F.sum("samples").alias("end")).select(
        "profile", F.array().cast("array<string>").alias("path"), F.lit(0.0).alias("start"), "end"
    )
    return paths.unionByName(root).select(
        "profile", "path", F.size("path").cast("int").alias("depth"), "start", "end"
    )


def frame_shares(
    totals: DataFrame, factor: float = 1.0, total: float | None = None, min_share: float = MIN_SHARE
) -> DataFrame:
    """Percent of the profile total per path, pruning paths narrower than ``min_share``.

    The profile total is the root's samples, or ``total`` when given and not below it.
    The root always stays; ``max_depth`` is the greatest remaining depth of the profile.
    """
    roots = totals.filter(F.col("depth") == 0).select("profile", F.col("samples").alias("_total"))
    if total is not None:
        roots = roots.withColumn("_total", F.greatest(F.col("_total"), F.lit(float(total))))
    joined = totals.join(roots, "profile")
    kept = joined.filter((F.col("depth") == 0) | (F.col("samples") >= F.col("_total") * F.lit(min_share)))
    depths = kept.groupBy("profile").agg(F.max("depth").cast("int").alias("max_depth"))
    return kept.join(depths, "profile").select(
        "profile", "path", "depth",
        (F.col("samples") * F.lit(factor)).alias("samples"),
        (F.lit(100.0) * F.col("samples") / F.col("_total")).alias("percent"),
        "max_depth",
    )


def flame_graph_frames(stacks: DataFrame, reverse: bool = False, min_share: float = MIN_SHARE) -> DataFrame:
    """Kept frames of each profile with depth, samples, interval and percent.

    One aggregation over the placed stacks yields both a path's samples and its interval.
    ``reverse`` builds the callers view: every stack is reversed (leaf first) first.
    """
    if reverse:
        stacks = stacks.withColumn("frames", F.reverse("frames"))
    placed = stack_offsets(merged_stacks(stacks)).withColumn("end", F.col("start") + F.col("samples"))
    paths = per_path(placed, F.sum("samples").alias("samples"), F.min("start").alias("start"), F.max("end").alias("end"))
    roots = placed.groupBy("profile").agg(F.sum("samples").alias("_total"))
    table = paths.join(roots, "profile").unionByName(
        roots.select(
            "profile", F.array().cast("array<string>").alias("path"), F.col("_total").alias("samples"),
            F.lit(0.0).alias("start"), F.col("_total").alias("end"), "_total",
        )
    )
    kept = table.filter((F.size("path") == 0) | (F.col("samples") >= F.col("_total") * F.lit(min_share)))
    return kept.select(
        "profile", "path", F.size("path").cast("int").alias("depth"), "samples", "start", "end",
        (F.lit(100.0) * F.col("samples") / F.col("_total")).alias("percent"),
    )


def diff_shares(stacks: DataFrame, negate: bool = False, factor: float = 1.0) -> DataFrame:
    """The differential table with each delta as a percent of the profile's total width.

    ``negate`` flips the sign of every delta (the second count becomes the reference).
    """
    table = diff_frames(stacks)
    sign = -1.0 if negate else 1.0
    roots = table.filter(F.col("depth") == 0).select("profile", F.col("width").alias("_total"))
    return table.join(roots, "profile").select(
        "profile", "path", "depth", "width",
        (F.lit(sign) * F.col("delta")).alias("delta"),
        F.try_divide(F.lit(100.0 * sign) * F.col("delta"), F.col("_total") * F.lit(factor)).alias("delta_percent"),
    )


def diff_frames(stacks: DataFrame) -> DataFrame:
    """Differential table of two-count stacks: width from the second count, delta on leaves.

    ``delta`` of a path sums ``samples - baseline`` over the stacks that end exactly there;
    ``max_abs_delta`` is the profile's greatest absolute delta, at least 1.
    """
    two = stacks.filter(F.col("baseline").isNotNull()).withColumn("d", F.col("samples") - F.col("baseline"))
    merged = two.groupBy("profile", "frames").agg(F.sum("samples").alias("samples"), F.sum("d").alias("d"))
    own = F.when(F.col("ends"), F.col("d")).otherwise(F.lit(0.0))
    paths = per_path(merged, F.sum("samples").alias("width"), F.sum(own).alias("delta"))
    root = merged.groupBy("profile").agg(F.sum("samples").alias("width")).select(
        "profile", F.array().cast("array<string>").alias("path"), "width", F.lit(0.0).alias("delta")
    )
    table = paths.unionByName(root)
    top = table.groupBy("profile").agg(
        F.greatest(F.lit(1.0), F.max(F.abs("delta"))).alias("max_abs_delta")
    )
    return table.join(top, "profile").select(
        "profile", "path", F.size("path").cast("int").alias("depth"), "width", "delta", "max_abs_delta"
    )


def matched_share(stacks: DataFrame, pattern: str) -> DataFrame:
    """Samples under any frame matching ``pattern`` (each stack counted once) per profile."""
    hit = F.exists("frames", lambda f: F.coalesce(f.rlike(pattern), F.lit(False)))
    out = stacks.groupBy("profile").agg(
        F.sum(F.when(hit, F.col("samples")).otherwise(F.lit(0.0))).alias("matched"),
        F.sum("samples").alias("total"),
    )
    return out.withColumn("percent", F.try_divide(F.lit(100.0) * F.col("matched"), F.col("total")))


def call_tree(stacks: DataFrame, pattern: str) -> DataFrame:
    """Distinct paths of the stacks whose ``;``-joined frames match ``pattern`` at the start."""
    anchored = f"^(?:{pattern})"
    matching = stacks.filter(F.coalesce(F.array_join("frames", ";").rlike(anchored), F.lit(False)))
    paths = per_path(matching.select("profile", "frames").distinct())
    return paths.select("profile", "path", F.size("path").cast("int").alias("depth"))


def focus_subtree(totals: DataFrame, target: Sequence[str]) -> DataFrame:
    """The target path, its ancestors (root included) and descendants, relative to it."""
    target = list(target)
    t = F.array(*[F.lit(x) for x in target])
    n = len(target)
    under = (F.size("path") >= n) & (F.slice("path", 1, max(n, 1)) == t) if n else F.lit(True)
    above = (F.size("path") < n) & (F.col("path") == F.slice(t, 1, F.greatest(F.size("path"), F.lit(0)))) \
        if n else F.lit(False)
    above = above | (F.size("path") == 0)
    anchors = totals.filter(F.col("path") == t).select("profile", F.col("samples").alias("_target"))
    kept = totals.filter(under | above).join(anchors, "profile")
    return kept.select(
        "profile", "path", "depth", "samples",
        (F.lit(100.0) * F.col("samples") / F.col("_target")).alias("percent"),
    )


def attrs_map(text: Column) -> Column:
    """Tab-separated ``name=value`` pairs as a map; a repeated name keeps its last value."""
    pairs = F.transform(
        F.filter(F.split(text, "\t", -1), lambda p: F.length(p) > 0),
        lambda p: F.struct(
            F.substring_index(p, "=", 1).alias("k"),
            F.when(F.instr(p, "=") > 0, F.substring(p, F.instr(p, "=") + 1, F.length(p))).alias("v"),
        ),
    )
    last = F.filter(
        pairs,
        lambda e, i: ~F.exists(F.slice(pairs, i + 2, F.greatest(F.size(pairs), F.lit(1))), lambda x: x["k"] == e["k"]),
    )
    return F.map_from_entries(last)


def annotate_frames(totals: DataFrame, attrs: DataFrame) -> DataFrame:
    """Each non-root path with its last frame's display attributes (null if none)."""
    frames = totals.filter(F.col("depth") > 0).select(
        "profile", "path", F.try_element_at("path", F.lit(-1)).alias("frame")
    )
    table = attrs.select(F.col("frame").alias("_frame"), attrs_map(F.col("attrs")).alias("attrs"))
    joined = frames.join(table, frames["frame"] == table["_frame"], "left")
    return joined.select("profile", "path", "frame", "attrs")


# -- DuckDB statements of the standard results over the raw ``folded_lines`` table -----------

_PARSED_SQL = """
WITH m AS (
  SELECT profile, regexp_extract(line, '^(.*)\\s+?(\\d+(?:\\.\\d*)?)$', ['head', 'n']) AS x
  FROM folded_lines WHERE regexp_matches(line, '^(.*)\\s+?(\\d+(?:\\.\\d*)?)$')),
t AS (
  SELECT profile, x.head AS head, CAST(x.n AS DOUBLE) AS last,
         regexp_matches(x.head, '^(.*)\\s+?(\\d+(?:\\.\\d*)?)$') AS two FROM m)
SELECT profile,
       string_split(regexp_replace(translate(CASE WHEN two THEN regexp_extract(head, '^(.*)\\s+?(\\d+(?:\\.\\d*)?)$', 1)
                                                  ELSE head END, '<>', '()'), ';+$', ''), ';') AS frames,
       last AS samples,
       CASE WHEN two THEN CAST(regexp_extract(head, '^(.*)\\s+?(\\d+(?:\\.\\d*)?)$', 2) AS DOUBLE) END AS baseline
FROM t
"""

READ_FOLDED_STACKS_SQL = _PARSED_SQL


def _totals_sql(frames: str = "frames") -> str:
    return f"""
WITH s AS (SELECT profile, {frames} AS frames, sum(samples) AS samples FROM ({_PARSED_SQL}) p GROUP BY 1, 2),
e AS (SELECT profile, unnest(list_transform(range(1, len(frames) + 1), lambda i: frames[1:i])) AS path, samples FROM s)
SELECT profile, path, CAST(len(path) AS INTEGER) AS depth, sum(samples) AS samples FROM e GROUP BY profile, path
UNION ALL
SELECT profile, CAST([] AS VARCHAR[]), 0, sum(samples) FROM s GROUP BY profile
"""


FRAME_TOTALS_SQL = _totals_sql()
CALLERS_FRAME_TOTALS_SQL = _totals_sql("list_reverse(frames)")

def _intervals_sql(frames: str = "frames") -> str:
    return f"""
WITH s AS (SELECT profile, {frames} AS frames, sum(samples) AS samples FROM ({_PARSED_SQL}) p GROUP BY 1, 2),
o AS (SELECT profile, frames, samples,
             coalesce(sum(samples) OVER (PARTITION BY profile ORDER BY frames
                                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS start FROM s),
e AS (SELECT profile, unnest(list_transform(range(1, len(frames) + 1), lambda i: frames[1:i])) AS path,
             start, start + samples AS "end" FROM o)
SELECT profile, path, CAST(len(path) AS INTEGER) AS depth, min(start) AS start, max("end") AS "end"
FROM e GROUP BY profile, path
UNION ALL
SELECT profile, CAST([] AS VARCHAR[]), 0, 0.0, sum(samples) FROM s GROUP BY profile
"""


FRAME_INTERVALS_SQL = _intervals_sql()

def _shares_sql(frames: str = "frames") -> str:
    return f"""
WITH t AS ({_totals_sql(frames)}),
r AS (SELECT profile, samples AS total FROM t WHERE depth = 0),
k AS (SELECT t.*, r.total FROM t JOIN r USING (profile) WHERE t.depth = 0 OR t.samples >= r.total * (0.1 / 1180))
SELECT profile, path, depth, samples, 100.0 * samples / total AS percent,
       CAST(max(depth) OVER (PARTITION BY profile) AS INTEGER) AS max_depth
FROM k
"""


def _flame_sql(frames: str = "frames") -> str:
    return f"""
SELECT s.profile, s.path, s.depth, s.samples, i.start, i."end", s.percent
FROM ({_shares_sql(frames)}) s JOIN ({_intervals_sql(frames)}) i ON s.profile = i.profile AND s.path = i.path
"""


FRAME_SHARES_SQL = _shares_sql()
FLAME_GRAPH_FRAMES_SQL = _flame_sql()
CALLERS_FLAME_GRAPH_FRAMES_SQL = _flame_sql("list_reverse(frames)")

DIFF_FRAMES_SQL = f"""
WITH s AS (SELECT profile, frames, sum(samples) AS samples, sum(samples - baseline) AS d
           FROM ({_PARSED_SQL}) p WHERE baseline IS NOT NULL GROUP BY 1, 2),
e AS (SELECT profile, frames, samples, d,
             unnest(list_transform(range(1, len(frames) + 1), lambda i: frames[1:i])) AS path FROM s),
t AS (SELECT profile, path, sum(samples) AS width,
             sum(CASE WHEN len(path) = len(frames) THEN d ELSE 0 END) AS delta FROM e GROUP BY profile, path
      UNION ALL SELECT profile, CAST([] AS VARCHAR[]), sum(samples), 0.0 FROM s GROUP BY profile)
SELECT profile, path, CAST(len(path) AS INTEGER) AS depth, width, delta,
       greatest(1.0, max(abs(delta)) OVER (PARTITION BY profile)) AS max_abs_delta
FROM t
"""

MATCHED_SHARE_SQL = f"""
WITH p AS ({_PARSED_SQL})
SELECT profile,
       sum(CASE WHEN coalesce(list_bool_or(list_transform(frames, lambda f: regexp_matches(f, 'FileInputStream'))), false)
                THEN samples ELSE 0 END) AS matched,
       sum(samples) AS total,
       100.0 * matched / total AS percent
FROM p GROUP BY profile
"""

CALL_TREE_SQL = f"""
WITH p AS (SELECT profile, frames FROM ({_PARSED_SQL}) x
           WHERE regexp_matches(array_to_string(frames, ';'), '^(?:.*TreeWalker\\.visit)')),
e AS (SELECT DISTINCT profile, unnest(list_transform(range(1, len(frames) + 1), lambda i: frames[1:i])) AS path FROM p)
SELECT profile, path, CAST(len(path) AS INTEGER) AS depth FROM e
"""

FOCUS_SUBTREE_SQL = f"""
WITH t AS ({FRAME_TOTALS_SQL}),
a AS (SELECT profile, samples AS target FROM t WHERE path = ['com.quillon.etl.Main.main'])
SELECT t.profile, t.path, t.depth, t.samples, 100.0 * t.samples / a.target AS percent
FROM t JOIN a USING (profile)
WHERE len(t.path) = 0 OR (len(t.path) >= 1 AND t.path[1:1] = ['com.quillon.etl.Main.main'])
"""

ANNOTATE_FRAMES_SQL = f"""
WITH t AS (SELECT profile, path, path[-1] AS frame FROM ({FRAME_TOTALS_SQL}) x WHERE depth > 0),
a AS (SELECT frame,
             list_transform(list_filter(string_split(attrs, chr(9)), lambda x: length(x) > 0),
                            lambda x: {{'k': split_part(x, '=', 1),
                                        'v': CASE WHEN contains(x, '=') THEN substr(x, strpos(x, '=') + 1) END}}) AS pairs
      FROM frame_attrs)
SELECT t.profile, t.path, t.frame,
       map_from_entries(list_filter(a.pairs, lambda e, i: NOT list_contains(list_transform(a.pairs[i + 1:], lambda y: y.k), e.k)))
         AS attrs
FROM t LEFT JOIN a ON t.frame = a.frame
"""

DIFF_FRAMES_NEGATED_SQL = f"""
WITH d AS ({DIFF_FRAMES_SQL}),
r AS (SELECT profile, width AS total FROM d WHERE depth = 0)
SELECT d.profile, d.path, d.depth, d.width, -d.delta AS delta, -100.0 * d.delta / r.total AS delta_percent
FROM d JOIN r USING (profile)
"""
