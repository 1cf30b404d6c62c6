"""Daily metrics, growing heaps, trending words and suggested terms against plain Python.

All points, snapshots and posts that a test builds are made up for it.
"""

import datetime as dt
import math
import tempfile
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from feedstats import jobs
from feedstats.operators import history as H

START = dt.datetime(2026, 3, 1, tzinfo=dt.UTC)


@pytest.fixture(params=["sf0.01", "odd"])
def tables(request, data_dir):
    return f"{data_dir}/{request.param}"


def expected_lives(snapshots):
    series = defaultdict(dict)
    for r in snapshots:
        heap = [p for p in r["pools"] or [] if p and (p["kind"], p["name"]) == ("heap", "total")]
        used, limit = ([p[f] for p in heap if p[f] is not None] for f in ("used", "max"))
        row = series[r["jvm"]].setdefault(r["ts"], ([], [], []))
        row[0].extend(used), row[1].extend(limit), row[2].append(sum(c["count"] or 0 for c in r["collectors"] or []))
    lives = {}
    for jvm, rows in series.items():
        groups, before = [[]], None
        for ts in sorted(rows):
            used, limit, runs = rows[ts]
            if before is not None and max(runs) < before:
                groups.append([])
            before = max(runs)
            groups[-1].append((ts, max(used, default=None), max(limit, default=0)))
        for group in groups:
            known = [(ts, used) for ts, used, _ in group if used is not None]
            if len(known) < 2:
                continue
            x = np.array([(ts - known[-1][0]).total_seconds() for ts, _ in known])
            growth, at_end = np.polyfit(x, np.array([float(u) for _, u in known]), 1)
            limit = max(m for *_, m in group)
            left = (limit - at_end) / growth if limit > 0 and growth > 0 else None
            lives[jvm, known[0][0].replace(tzinfo=None)] = (known[-1][0].replace(tzinfo=None), len(known), growth, limit if limit > 0 else None, left)
    return lives


def _lives(df):
    return {(r.jvm, r.life_start): tuple(r)[2:] for r in df.collect()}


def _same_lives(got, want):
    assert got.keys() == want.keys()
    for key, (end, points, growth, limit, left) in want.items():
        assert (got[key][0], got[key][1], got[key][3]) == (end, points, limit)
        assert got[key][2] == pytest.approx(growth, rel=1e-6, abs=1e-3)
        if abs(growth) > 1e-3:
            assert got[key][4] == (None if left is None else pytest.approx(left, rel=1e-5, abs=1e-3))


def test_heap_growth_equals_plain_python(spark, tables):
    want = expected_lives(pq.read_table(f"{tables}/memory_snapshots.parquet").to_pylist())
    assert want
    _same_lives(_lives(jobs.memory_leaks(spark, tables)), want)


def test_heap_of_a_restarted_jvm(spark):
    """Two lives over several hours, the second one without a limit; repeats change nothing."""
    rows = []
    for i in range(12):
        life, step = divmod(i, 6)
        used = None if i == 2 else 1000 + 500 * step
        pools = [("heap", "total", used, -1 if life else 10_000), ("heap", "eden", 5, 5)]
        rows.append(("a", START + dt.timedelta(minutes=40 * i), pools, [("old", step), ("new", None)]))
    schema = (
        "jvm string, ts timestamp, pools array<struct<kind: string, name: string, used: long, max: long>>, "
        "collectors array<struct<name: string, count: long>>"
    )
    got = H.memory_leaks(spark.createDataFrame(rows + rows[3:5], schema)).orderBy("life_start").collect()
    assert [(r.points, r.heap_limit) for r in got] == [(5, 10_000), (6, None)]
    assert [r.growth for r in got] == pytest.approx([500 / 2400] * 2)
    assert got[0].seconds_left == pytest.approx((10_000 - 3500) / (500 / 2400)) and got[1].seconds_left is None


def test_trending_words_equal_plain_python(spark, tables):
    counts = {(r.time_slice, r.word): r["count"] for r in jobs.words_by_slice(spark, tables).collect()}
    totals = {r.time_slice: r.total_tweets for r in jobs.posts_per_slice(spark, tables).collect()}
    by_slice, before, posts_before, want = defaultdict(dict), Counter(), 0, []
    for (label, word), n in counts.items():
        by_slice[label][word] = n
    for label in sorted(totals):
        rows = []
        for word, n in by_slice[label].items():
            if n * posts_before > totals[label] * before[word]:
                expected = totals[label] * before[word] / posts_before
                rows.append((-(n - expected) / math.sqrt(expected + 1), word, n))
        want += [(label, rank, word, n) for rank, (_, word, n) in enumerate(sorted(rows)[:20], 1)]
        before.update(by_slice[label])
        posts_before += totals[label]
    got = [tuple(r)[:4] for r in jobs.trending_words(spark, tables).orderBy("time_slice", "rank").collect()]
    assert want and got == want


def test_suggested_terms_equal_plain_python(spark, tables):
    terms = defaultdict(set)
    posts = jobs.P.drop_malformed(jobs.load(spark, tables, "posts")).withColumn("row", F.monotonically_increasing_id())
    rows = jobs.P.with_tokens(posts).select("row", "tokens").collect()
    for r in rows:
        terms[r.row] = {(t[1:] if t[:1] in ("#", "@") else t).lower() for t in r.tokens or []}
    matching = [t for t in terms.values() if any(set(p.split()) <= t for p in jobs.TRACKED_PHRASES)]
    inside, everywhere = (Counter(w for t in group for w in t if w) for group in (matching, terms.values()))
    got = {r.term: (r.matching, r.posts, r.lift) for r in jobs.suggest_track_terms(spark, tables).collect()}
    assert got.keys() == inside.keys() and got
    for term, n in inside.items():
        lift = (n / len(matching)) / (everywhere[term] / len(terms))
        assert got[term] == (n, everywhere[term], pytest.approx(lift))


def test_slice_reports_equal_plain_python(spark, tables):
    """Rankings, hashtags and counts without retweets, counted from each post's tokens."""
    posts = jobs.P.assign_time_slices(jobs.P.with_tokens(jobs.P.drop_malformed(jobs.load(spark, tables, "posts"))))
    rows = posts.select("time_slice", "tokens", F.col("retweeted_status").isNotNull().alias("retweet")).collect()
    words, originals, totals, original_totals = defaultdict(Counter), Counter(), Counter(), Counter()
    for r in rows:
        if r.time_slice is not None:
            words[r.time_slice].update(r.tokens or [])
            totals[r.time_slice] += 1
            if not r.retweet:
                originals.update((r.time_slice, w) for w in r.tokens or [])
                original_totals[r.time_slice] += 1

    def top(counts, k):
        ranked = sorted(counts.items(), key=lambda c: (-c[1], c[0]))[:k]
        return [(rank, word, n) for rank, (word, n) in enumerate(ranked, 1)]

    nested = {r.time_slice: (r.total_tweets, [tuple(w) for w in r.words]) for r in jobs.nest_rankings(spark, tables).collect()}
    assert nested == {s: (totals[s], top(c, 20)) for s, c in words.items() if c}
    tags = sorted(tuple(r) for r in jobs.hashtag_trends_per_slice(spark, tables).collect())
    hashtags = {s: {w: n for w, n in c.items() if w.startswith("#")} for s, c in words.items()}
    assert tags == sorted((s, *row, totals[s]) for s, c in hashtags.items() for row in top(c, 10))
    got = {(r.time_slice, r.word): (r["count"], r.total_tweets) for r in jobs.words_by_slice_originals_only(spark, tables).collect()}
    assert got == {(s, w): (n, original_totals[s]) for (s, w), n in originals.items()}
