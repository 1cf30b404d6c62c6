"""Hand-built rows for feed validity, empty tables, folded lines, spread-out intervals and the
newer reports."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from feedstats import jobs
from feedstats.operators import frames as FR
from feedstats.operators import metrics as M
from feedstats.session import new_output_dir
from feedstats.streaming import capture as CAP


def test_folded_lines(spark):
    lines = ["a;b 5.", "a;b; 5", " 7", "a;<b> 1 2.5", "a b", "5", "", "a;;b 3"]
    rows = spark.createDataFrame([("p", line) for line in lines], "profile string, line string")
    stacks, invalid = FR.read_folded_stacks(rows)
    got = [(r.frames, r.samples, r.baseline) for r in stacks.collect()]
    assert got == [
        (["a", "b"], 5.0, None), (["a", "b"], 5.0, None), ([], 7.0, None), (["a", "(b)"], 2.5, 1.0), (["a", "", "b"], 3.0, None),
    ]
    assert invalid.first().invalid_lines == 3


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_interval_starts_do_not_depend_on_shuffle_reuse(spark, reuse):
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    try:
        stacks = spark.range(60000).select(
            (F.col("id") % 3).cast("string").alias("profile"),
            F.array(F.lpad(F.col("id").cast("string"), 6, "0")).alias("frames"),
            F.lit(1.0).alias("samples"),
        )
        starts = FR.stack_offsets(stacks)
        wrong = starts.filter(F.col("start") != F.floor(F.col("frames")[0].cast("int") / 3))
        assert starts.count() == 60000 and wrong.isEmpty()
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")


def test_gauges_tagged_by_prefix(spark):
    rows = [(dt.datetime(2026, 3, 1), "a.b", jvm, {"x": 1.0, "y": None}) for jvm in ("7@h", None)]
    points = M.tag_gauge_points(spark.createDataFrame(rows, "ts timestamp, prefix string, jvm string, gauges map<string,double>"))
    tags = {tuple(sorted(r.tags.items())) for r in points.collect()}
    assert points.count() == 4
    assert tags == {
        (("hostname", "h"), ("jvmName", "7@h"), ("pid", "7"), ("prefix", "a.b")),
        (("hostname", "unknown"), ("pid", "unknown"), ("prefix", "a.b")),
    }


def test_seed_archive_is_counted_once(spark):
    folder = new_output_dir(spark, "seed")
    spark.range(3).selectExpr("cast(id as string) as value").write.text(f"{folder}/archive")
    assert CAP.seed_count(spark, f"{folder}/archive", f"{folder}/count") == 3
    spark.range(2).selectExpr("cast(id as string) as value").write.mode("append").text(f"{folder}/archive")
    assert CAP.seed_count(spark, f"{folder}/archive", f"{folder}/count") == 3


def test_latest_versions(spark, small_dir):
    rows = jobs.latest_post_versions(spark, small_dir).collect()
    posts = spark.read.parquet(f"{small_dir}/posts.parquet").select("id", "retweet_count", "favorite_count").collect()
    most = {}
    for post in posts:
        most[post.id] = max(most.get(post.id, (-1, -1)), (post.retweet_count, post.favorite_count))
    assert {r.id: (r.retweet_count, r.favorite_count) for r in rows} == most
    assert sum(r.deliveries for r in rows) == len(posts)


def test_nested_authors(spark, small_dir):
    rows = jobs.nest_authors_per_word(spark, small_dir).collect()
    assert [(-r.total, r.word) for r in rows] == sorted((-r.total, r.word) for r in rows)
    for r in rows:
        counts = sum(a["count"] for a in r.authors)
        assert [a["rank"] for a in r.authors] == list(range(1, len(r.authors) + 1))
        assert counts == r.total if len(r.authors) < 5 else counts <= r.total
