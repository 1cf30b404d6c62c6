"""Sorted feed lines, watched areas, listed stacks and deep call trees, on rows with known results.

All posts, messages and stacks are made up for these tests.
"""

import json
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from feedstats import jobs
from feedstats.operators import areas as AR
from feedstats.operators import frames as FR

BIG = 9007199254740993  # no double holds it


def test_points_in_thousands_of_areas(spark):
    rng = random.Random(8)
    areas = []
    for i in range(3000):
        south, west, size = rng.uniform(-90, 80), rng.uniform(-180, 170), 10 ** rng.uniform(-4, 2)
        areas.append((f"a{i}", south, west, south + size * rng.random(), west + size, f"p{i % 900}" if i % 3 == 0 else None))
    areas += [("world", -90.0, -180.0, 90.0, 180.0, "p0"), ("half", None, 0.0, 1.0, 1.0, None), ("none", 5.0, 5.0, 4.0, 6.0, "p1")]
    areas += [("point", 2.0, 4.0, 2.0, 4.0, None), ("corner", 2.0, 4.0, 6.0, 8.0, None)]
    rows = [(i, rng.uniform(-180, 180), rng.uniform(-90, 90), f"p{rng.randrange(2000)}") for i in range(400)]
    rows += [(1000, 4.0, 2.0, None), (1001, 8.0, 6.0, None), (1002, None, 3.0, "p1"), (1003, None, None, None), (1000, 4.0, 2.0, None)]
    want = Counter()
    for i, x, y, place in rows:
        for name, south, west, north, east, place_id in areas:
            boxed = None not in (x, y, south, west, north, east) and south <= y <= north and west <= x <= east
            if boxed or place is not None and place == place_id:
                want[i, name] += 1
    points = spark.createDataFrame(rows, "id long, longitude double, latitude double, place_id string")
    table = spark.createDataFrame(areas, "area string, south double, west double, north double, east double, place_id string")
    assert Counter((r.id, r.area) for r in AR.join_areas(points, table).collect()) == want
    assert AR.join_areas(points, table.limit(0)).count() == 0


def test_area_report(spark, small_dir):
    posts = jobs._posts(spark, small_dir)
    areas = spark.read.parquet(f"{small_dir}/watch_areas.parquet")
    got = {r.area: r for r in jobs.area_report(spark, small_dir).collect()}
    boxes = [r.asDict() for r in areas.collect()]
    assert set(got) == {b["area"] for b in boxes}
    rows = (
        posts.filter("text is not null and created_at is not null")
        .select("coordinates.coordinates", F.col("place.id").alias("place"), F.col("user.id").alias("author"))
        .collect()
    )
    for box in boxes:
        authors, count = set(), 0
        for point, place, author in rows:
            bounds = [box[side] for side in ("south", "north", "west", "east")]
            inside = point and len(point) > 1 and None not in (*bounds, *point[:2]) and (
                bounds[0] <= point[1] <= bounds[1] and bounds[2] <= point[0] <= bounds[3]
            )
            if inside or place is not None and place == box["place_id"]:
                count += 1
                authors.add(author)
        row = got[box["area"]]
        assert (row.posts, row.authors) == (count, len(authors - {None}))
        ranks = [(-w["count"], w["word"]) for w in row.top_words]
        assert ranks == sorted(ranks) and len(ranks) <= 10 and (count == 0) == (row.first_post is None)


def test_paths_of_deep_stacks(spark):
    rng = random.Random(10)
    stacks = {tuple(rng.choice("ab") for _ in range(rng.choice([1, 3, 500]))) for _ in range(60)} | {()}
    rows = [(p, list(s), 1.5, 1.0) for s in stacks for p in ("p", None)]
    table = FR.frame_totals(spark.createDataFrame(rows, "profile string, frames array<string>, samples double, baseline double"))
    want = Counter()
    for stack in stacks:
        for depth in range(len(stack) + 1):
            want[stack[:depth]] += 1.5
    for profile in ("p", None):
        found = table.filter(F.col("profile").eqNullSafe(F.lit(profile))).collect()
        assert {tuple(r.path): r.samples for r in found} == want and all(r.depth == len(r.path) for r in found)


JOBS_OF_EMPTY_TABLES = ("write_folded_stacks", "export_folded_profiles", "approx_top_words", "sort_feed", "area_report", "busy_profiles", "flame_graph_frames")


@pytest.mark.parametrize("rows", [0, 3])
def test_jobs_on_tables_of_few_rows(spark, small_dir, tmp_path, rows):
    for name in ("posts", "feed_lines", "metric_points", "stack_samples", "folded_lines", "watch_areas"):
        spark.read.parquet(f"{small_dir}/{name}.parquet").limit(rows).write.parquet(f"{tmp_path}/{name}.parquet")
    for job in JOBS_OF_EMPTY_TABLES:
        found = getattr(jobs, job)(spark, str(tmp_path))
        assert found.columns and (rows or found.count() == 0), job
        found.collect()
