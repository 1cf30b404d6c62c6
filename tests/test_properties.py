"""Laws the results obey on the real tables, and independence from partitioning."""

import random

from pyspark.sql import functions as F

from feedstats import jobs
from feedstats.functions.text import tokenize
from feedstats.operators import frames as FR
from feedstats.operators import reports as R
from feedstats.sources.tables import load
from tests import brute


def test_word_counts_sum_to_token_count(spark, small_dir):
    total = jobs.word_counts(spark, small_dir).agg(F.sum("count")).first()[0]
    assert total == jobs.tokenize_posts(spark, small_dir).count()


def test_author_counts_sum_to_word_totals(spark, small_dir):
    bad = (
        jobs.words_by_author(spark, small_dir)
        .groupBy("word").agg(F.sum("count").alias("s"), F.max("total").alias("t"), F.min("total").alias("u"))
        .filter((F.col("s") != F.col("t")) | (F.col("t") != F.col("u")))
    )
    assert bad.count() == 0


def test_children_never_outweigh_parents(spark, small_dir):
    totals = jobs.frame_totals(spark, small_dir)
    parents = totals.select("profile", F.col("path").alias("parent"), F.col("samples").alias("ps"))
    children = totals.filter(F.col("depth") > 0).withColumn(
        "parent", F.slice("path", 1, F.greatest(F.col("depth") - 1, F.lit(0)))
    )
    joined = children.join(parents, ["profile", "parent"])
    assert joined.count() == children.count()
    assert joined.filter(F.col("samples") > F.col("ps") + 1e-9).count() == 0


def test_interval_widths_equal_totals(spark, small_dir):
    widths = jobs.frame_intervals(spark, small_dir).select("profile", "path", (F.col("end") - F.col("start")).alias("w"))
    joined = widths.join(jobs.frame_totals(spark, small_dir), ["profile", "path"])
    assert joined.count() == widths.count()
    assert joined.filter(F.abs(F.col("w") - F.col("samples")) > 1e-6).count() == 0


def test_overall_fold_is_sum_of_hosts(spark, small_dir):
    scoped = jobs.fold_stacks_by_scope(spark, small_dir)
    hosts = scoped.filter(F.col("scope") == "host").groupBy("stack").agg(F.sum("total").alias("h"))
    overall = scoped.filter(F.col("scope") == "all").select("stack", F.col("total").alias("a"))
    joined = overall.join(hosts, "stack", "full")
    assert joined.filter(F.abs(F.coalesce("a", F.lit(0.0)) - F.coalesce("h", F.lit(0.0))) > 1e-6).count() == 0


def test_results_do_not_depend_on_partitioning(spark, small_dir):
    posts = load(spark, small_dir, "posts")

    def counts(df):
        return sorted(tuple(r) for r in R.word_counts(df).collect())

    assert counts(posts.coalesce(1)) == counts(posts.repartition(7))
    stacks, _ = FR.read_folded_stacks(load(spark, small_dir, "folded_lines"))
    merged = FR.merged_stacks(stacks)

    def starts(n):
        return {(r.profile, tuple(r.frames)): r.start for r in FR.stack_offsets(merged, partitions=n).collect()}

    one, seven = starts(1), starts(7)
    assert one.keys() == seven.keys()
    assert max(abs(one[k] - seven[k]) for k in one) < 1e-6


def _random_case(rng):
    # Made-up text for the test: words, entities, emoji, accents, line feeds, tabs, ellipses.
    pieces = ["go", "#tag", "@who", "http://x.y/z", "naïve", "😀", "\n", "\t", "…", "l'uomo", "a''b", "3.5", "  "]
    text = "".join(rng.choice(pieces) + rng.choice(["", " ", "  "]) for _ in range(rng.randint(0, 8)))
    n = len(text)
    spans = []
    for _ in range(rng.randint(0, 4)):
        start = rng.randint(-2, n + 2)
        spans.append([start, start + rng.randint(-1, 8)])
    if rng.random() < 0.2:
        spans.append([None, 3])
    return text, spans


def test_tokenizer_matches_plain_python_on_random_texts(spark):
    rng = random.Random(7)
    cases = [_random_case(rng) for _ in range(400)]
    df = spark.createDataFrame(cases, "text string, spans array<array<bigint>>")
    got = [r.t for r in df.select(tokenize(F.col("text"), F.col("spans")).alias("t")).collect()]
    wrong = [(t, s, g) for (t, s), g in zip(cases, got) if brute.tokenize(t, s) != g]
    assert not wrong[:3]


def _original_tokens(small_dir):
    """(author, created_at, tokens) of well-formed original posts, tokenized in plain Python."""
    import os

    import pyarrow.parquet as pq

    rows = pq.read_table(os.path.join(small_dir, "posts.parquet"),
                         columns=["text", "created_at", "user", "entities", "retweeted_status"]).to_pylist()
    out = []
    for r in rows:
        if r["text"] is None or r["created_at"] is None or r["retweeted_status"] is not None:
            continue
        ent = r["entities"] or {}
        spans = [e["indices"] for name in ("hashtags", "media", "urls", "user_mentions") for e in (ent.get(name) or [])]
        out.append(((r["user"] or {}).get("screen_name"), r["created_at"], brute.tokenize(r["text"], spans)))
    return out


def test_originals_only_variants_match_plain_python(spark, small_dir):
    from collections import Counter

    posts = _original_tokens(small_dir)
    tags = Counter(t for _, _, toks in posts for t in toks if t.startswith("#"))
    got = {r.word: r["count"] for r in jobs.hashtag_counts_originals_only(spark, small_dir).collect()}
    assert got == dict(tags)
    pairs = Counter((t, a) for a, _, toks in posts for t in toks)
    ranked = {}
    for (word, author), n in pairs.items():
        ranked.setdefault(word, []).append((-n, author is None, author or "", author, n))
    want = sorted(
        (word, sum(x[4] for x in lst), i + 1, x[3], x[4])
        for word, lst in ranked.items() for i, x in enumerate(sorted(lst)[:5])
    )
    got = sorted(tuple(r) for r in jobs.top_authors_per_word_originals_only(spark, small_dir).collect())
    assert got == want
