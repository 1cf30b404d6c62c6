"""Readers and writers: exact round trips through JSON lines, text archives and exports."""

import os
import tempfile

from pyspark.sql import functions as F

from feedstats.operators import reports as R
from feedstats.operators.posts import post_tokens
from feedstats.sources.posts import read_posts, read_posts_inferred, register_posts
from feedstats.sources.tables import load


def _scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def _tokens(df):
    return sorted((r.id, tuple(r.tokens)) for r in post_tokens(df).select("id", "tokens").collect())


def test_json_lines_round_trip(spark, small_dir):
    posts = load(spark, small_dir, "posts")
    path = _scratch() + "/posts-json"
    posts.write.json(path)
    declared = read_posts(spark, path, fmt="json")
    inferred = read_posts_inferred(spark, path)
    assert declared.schema == posts.schema and inferred.schema == posts.schema
    want = _tokens(posts)
    assert _tokens(declared) == want
    assert _tokens(inferred) == want


def test_empty_and_blank_files_give_no_posts(spark):
    folder = _scratch()
    open(os.path.join(folder, "empty.json"), "w").close()
    with open(os.path.join(folder, "blank.json"), "w") as f:
        f.write("\n")
    for name in ("empty.json", "blank.json"):
        posts = read_posts(spark, os.path.join(folder, name), fmt="json")
        assert R.word_counts(posts).count() == 0


def test_registered_view_is_queryable(spark, small_dir):
    posts = load(spark, small_dir, "posts")
    schema = register_posts(posts, "posts_view", cache=False)
    assert "user" in schema.fieldNames()
    n = spark.sql("SELECT count(*) AS n FROM posts_view").first().n
    assert n == posts.count()


def test_folded_export_round_trip(spark):
    from feedstats.operators import frames as FR

    # Made-up stacks for the test, one with a space inside a frame.
    rows = spark.createDataFrame(
        [("a_1", "x;y", 3), ("a_1", "main thread;z", 12), ("b_2", "x", 1)], "label string, stack string, count bigint"
    )
    out = _scratch() + "/folded"
    FR.write_folded(rows, out)
    back = sorted(tuple(r) for r in FR.read_folded(spark, out).collect())
    assert back == sorted(tuple(r) for r in rows.collect())
    text = sorted(open(os.path.join(out, "label=a_1", f)).read() for f in os.listdir(os.path.join(out, "label=a_1"))
                  if f.startswith("part-"))
    assert "".join(text).splitlines() == ["main thread;z 12", "x;y 3"]
