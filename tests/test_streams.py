"""Streaming jobs: equal to an independent batch computation, also across a restart."""

import datetime as dt
import json
import os
import random
import re
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from feedstats import jobs
from feedstats.sources.posts import POST_SCHEMA_DDL
from feedstats.streaming import capture as CAP
from feedstats.streaming import changelog as CL
from feedstats.streaming import profiles as SPR
from feedstats.streaming import words as SW
from feedstats.streaming.sources import read_stream, run_available
from tests import brute
from tests.streams import grow, split_table, staged


def _scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


# -- capture ---------------------------------------------------------------------------------

PHRASES = ("kalomira", "big news")
FOLLOW = (1100000000, 1100007919)


def _complete(v):
    return v.startswith('{"created_at"') and re.search(r"\}\r*\Z", v) is not None


def _parse(v):
    try:
        obj = json.loads(re.sub(r"\r+\Z", "", v))
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


def _selected(post):
    by_author = (post.get("user") or {}).get("id") in FOLLOW
    by_terms = False
    if post.get("text") is not None and post.get("created_at") is not None:
        rt = post.get("retweeted_status")
        text = rt.get("text") if rt else post.get("text")
        ent = (rt.get("entities") if rt else post.get("entities")) or {}
        spans = [e.get("indices") for name in ("hashtags", "media", "urls", "user_mentions")
                 for e in (ent.get(name) or [])]
        terms = {(t[1:] if t[:1] in "#@" else t).lower() for t in brute.tokenize(text, spans)}
        by_terms = any(all(w in terms for w in p.split()) for p in PHRASES)
    return (by_terms or by_author) and post.get("lang") == "en"


def expected_capture(path):
    rows = []
    for seq, value in zip(*pq.read_table(path, columns=["seq", "value"]).to_pydict().values()):
        if not _complete(value):
            continue
        post = _parse(value)
        if post is None or not _selected(post):
            continue
        rows.append((seq, post.get("id"), (post.get("user") or {}).get("screen_name"),
                     post.get("created_at"), value.replace("\r", "")))
    return sorted(rows)


def test_capture_matches_plain_python(spark, small_dir):
    got = _rows(jobs.capture_stream(spark, small_dir), ["seq", "id", "screen_name", "created_at", "value"])
    assert got == expected_capture(os.path.join(small_dir, "feed_lines.parquet"))
    assert got


def test_capture_resumes_without_loss_or_repeats(spark, small_dir):
    src = os.path.join(small_dir, "feed_lines.parquet")
    paths = split_table(src, 4)
    folder = staged(paths, 2)
    out, ck = _scratch() + "/archive", _scratch() + "/ck"
    schema = spark.read.parquet(src).schema

    def run():
        lines = read_stream(spark, folder, schema=schema, max_files=1)
        run_available(CAP.capture_stream(lines, out, ck, phrases=PHRASES, follow=FOLLOW, languages=("en",)))

    run()
    grow(folder, paths, 4)
    run()
    got = _rows(CAP.read_archive(spark, out), ["seq", "id", "screen_name", "created_at", "value"])
    assert got == expected_capture(src)


def test_captured_lines_keep_inner_carriage_returns(spark):
    # A made-up post with a carriage return between two keys and two behind it.
    line = '{"created_at":"now",\r"id":1,"text":"tea","user":{"id":7}}'
    rows = CAP.capture_rows(spark.createDataFrame([(1, line + "\r\r")], "seq long, value string"), follow=[7])
    assert [r.value for r in rows.collect()] == [line]


def test_capture_needs_a_selection(spark, small_dir):
    lines = read_stream(spark, os.path.join(small_dir, "feed_lines.parquet"))
    try:
        CAP.capture_stream(lines, _scratch(), _scratch(), languages=("en",))
    except ValueError:
        return
    raise AssertionError("capture started without terms, authors or area")


def expected_progress(path):
    table = pq.read_table(path, columns=["seq", "value"]).to_pydict()
    posts = size = 0
    author = control = None
    for seq, value in sorted(zip(table["seq"], table["value"])):
        if _complete(value):
            posts += 1
            size += len(re.sub(r"\r+\Z", "", value).encode("utf-8")) + 1
            post = _parse(value)
            author = ((post.get("user") or {}).get("screen_name")) if post else None
        if not value.startswith('{"created_at"'):
            obj = _parse(value)
            kinds = ("disconnect", "warning", "limit", "scrub_geo", "delete")
            kind = next((k for k in kinds if value.startswith('{"%s"' % k)), "keep-alive")
            if kind in ("disconnect", "warning"):
                code = (obj or {}).get(kind, {}).get("code") if obj else None
                control = f"{kind.capitalize()} ({'null' if code is None else code})"
            else:
                control = {"limit": "Limit", "scrub_geo": "Scrub geo", "delete": "Delete"}.get(kind, "Keep-alive")
    return posts, size, author, control


def test_progress_matches_plain_python(spark, small_dir):
    row = jobs.capture_progress(spark, small_dir).collect()
    assert len(row) == 1
    got = tuple(row[0])
    assert got == expected_progress(os.path.join(small_dir, "feed_lines.parquet"))


# -- per-second trace counts -----------------------------------------------------------------


# -- counter rates ---------------------------------------------------------------------------

def expected_rates(cpu_path, memory_path):
    out = []
    cpu = pq.read_table(cpu_path).to_pylist()
    state = {}
    for r in cpu:
        last_ts, pa, pb = state.get(r["jvm"], (None, None, None))
        if last_ts is not None and r["ts"] <= last_ts:
            continue
        if pa is not None and pa > 0 and pb > 0:
            elapsed = r["uptime_ms"] - pa
            usage = None if elapsed == 0 else min(99.0, (r["cpu_ns"] - pb) / (elapsed * 10000.0 * r["processors"]))
            out.append(("cpu_usage", r["jvm"], None, r["ts"], None if usage is None else round(usage, 9)))
        state[r["jvm"]] = (r["ts"], r["uptime_ms"], r["cpu_ns"])
    gc = {}
    for r in pq.read_table(memory_path).to_pylist():
        for c in r["collectors"] or []:
            key = (r["jvm"], c["name"])
            last_ts, best = gc.get(key, (None, None))
            if last_ts is not None and r["ts"] <= last_ts:
                continue
            runtime = c["time_ms"] - max(0, best if best is not None else 0)
            out.append(("gc_runtime", r["jvm"], c["name"], r["ts"], float(runtime)))
            gc[key] = (r["ts"], c["time_ms"] if best is None else max(best, c["time_ms"]))
    return sorted(out, key=repr)


def test_counter_rates_follow_table_order_across_restart(spark, small_dir):
    cpu_src = os.path.join(small_dir, "cpu_snapshots.parquet")
    mem_src = os.path.join(small_dir, "memory_snapshots.parquet")
    cpu_paths, mem_paths = split_table(cpu_src, 3), split_table(mem_src, 3)
    cpu_dir, mem_dir = staged(cpu_paths, 1), staged(mem_paths, 1)
    out, ck = _scratch() + "/rates", _scratch() + "/ck"

    def run():
        cpu = read_stream(spark, cpu_dir, schema=spark.read.parquet(cpu_src).schema, max_files=1)
        mem = read_stream(spark, mem_dir, schema=spark.read.parquet(mem_src).schema, max_files=1)
        run_available(SPR.stream_counter_rates(cpu, mem, out, ck))

    run()
    grow(cpu_dir, cpu_paths, 3)
    grow(mem_dir, mem_paths, 3)
    run()
    got = [
        (r.kind, r.jvm, r.collector, r.ts.replace(tzinfo=None),
         None if r.value is None else (round(r.value, 9) if r.kind == "cpu_usage" else r.value))
        for r in spark.read.parquet(out).collect()
    ]
    want = [(k, j, c, ts.replace(tzinfo=None), v) for k, j, c, ts, v in expected_rates(cpu_src, mem_src)]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_busy_jvm_is_compared_in_pieces(spark):
    """One JVM has nearly all rows, out of order and with repeats, in pieces of seven rows."""
    rng = random.Random(4)
    start = dt.datetime(2026, 3, 1, tzinfo=dt.UTC)
    cpu, memory = [], []
    for i in range(600):
        ts = start + dt.timedelta(seconds=i * 60 + rng.choice([0, 0, 0, 90, -400, 7200 if i % 97 == 0 else 0]))
        jvm = "busy" if rng.random() < 0.95 else "calm"
        uptime, busy = rng.choice([0, i * 1000, i * 1000]), i * rng.randrange(1, 10**9)
        cpu.append({"jvm": jvm, "ts": ts, "uptime_ms": uptime, "cpu_ns": busy, "processors": 4})
        collectors = [("old", i * 3 % 500), ("new", i), ("new", i + 1)][: rng.randrange(4)]
        memory.append({"jvm": jvm, "ts": ts, "collectors": [{"name": n, "time_ms": t} for n, t in collectors]})
    paths = [f"{_scratch()}/snapshots.parquet" for _ in range(2)]
    for path, rows in zip(paths, (cpu, memory)):
        pq.write_table(pa.Table.from_pylist(rows), path)
    parts = [split_table(p, 3) for p in paths]
    dirs = [staged(p, 1) for p in parts]
    out, ck = _scratch() + "/rates", _scratch() + "/ck"

    def run():
        tables = [read_stream(spark, d, schema=spark.read.parquet(p).schema, max_files=1) for d, p in zip(dirs, paths)]
        run_available(SPR.stream_counter_rates(*tables, out, ck, piece_rows=7))

    run()
    for d, p in zip(dirs, parts):
        grow(d, p, 3)
    run()
    got = [
        (r.kind, r.jvm, r.collector, r.ts.replace(tzinfo=None), None if r.value is None else round(r.value, 9))
        for r in spark.read.parquet(out).collect()
    ]
    want = [(k, j, c, ts.replace(tzinfo=None), v) for k, j, c, ts, v in expected_rates(*paths)]
    assert len(want) > 500 and sorted(got, key=repr) == sorted(want, key=repr)


def test_counters_of_idle_jvms_are_forgotten(spark):
    schema = "jvm string, ts timestamp, uptime_ms long, cpu_ns long, processors int"
    memory = spark.createDataFrame([], "jvm string, ts timestamp, collectors array<struct<name: string, time_ms: long>>")
    folder, none, out, ck = _scratch(), _scratch(), _scratch(), _scratch()
    memory.write.mode("append").parquet(none)
    for minute, timeout in ((1, 10**9), (2, 10**9), (3, 0)):
        row = ("a", dt.datetime(2026, 3, 1, 0, minute), minute * 60000, minute * 10**9, 1)
        spark.createDataFrame([row], schema).write.mode("append").parquet(folder)
        cpu = read_stream(spark, folder, schema=spark.read.parquet(folder).schema)
        run_available(SPR.stream_counter_rates(cpu, read_stream(spark, none, schema=memory.schema), out, ck, idle_timeout_ms=timeout))
    assert [r.ts.minute for r in spark.read.parquet(out).collect()] == [2]


# -- word counts per slice -------------------------------------------------------------------

def test_slice_words_stream_equals_batch_across_restart(spark, data_dir):
    tables = os.path.join(data_dir, "odd")
    if not os.path.isdir(tables):
        tables = os.path.join(data_dir, "sf0.01")
    src = os.path.join(tables, "posts.parquet")
    paths = split_table(src, 3)
    folder = staged(paths, 1)
    out, ck = _scratch() + "/changes", _scratch() + "/ck"

    def run():
        posts = read_stream(spark, folder, schema=POST_SCHEMA_DDL, max_files=1)
        run_available(SW.stream_words_by_slice(posts, out, ck, whole_every=2))

    run()
    grow(folder, paths, 3)
    run()
    cols = ["time_slice", "word", "count", "total_tweets"]
    current = SW.current_words_by_slice(spark, out, ck, whole_every=2)
    assert _rows(current, cols) == _rows(jobs.words_by_slice(spark, tables), cols)
    assert {f.rsplit("/", 2)[1] for f in current.inputFiles()} == {"2"}  # the whole table only


def test_table_of_changes_survives_a_repeated_batch(spark):
    schema, log, want = "k string, v long", _scratch(), {}
    for batch in range(8):
        changed = {f"k{i}": batch * 10 + i for i in range(batch % 3, 6, 2)} if batch != 4 else {}
        changed[None] = batch
        want.update(changed)
        if batch in (3, 6):  # a stop in the middle: other rows were written first
            CL.write_batch(spark.createDataFrame([("k0", -1)], schema), log, batch, schema, ["k"], every=3)
        CL.write_batch(spark.createDataFrame(list(changed.items()), schema), log, batch, schema, ["k"], every=3)
        table = CL.table_as_of(spark, log, batch, schema, ["k"], every=3)
        assert {r.k: r.v for r in table.collect()} == want
        assert len(table.inputFiles()) and all(int(f.rsplit("/", 2)[1]) >= batch - batch % 3 for f in table.inputFiles())
    assert CL.table_as_of(spark, log, None, schema, ["k"]).count() == 0


# -- estimates -------------------------------------------------------------------------------

def test_approx_top_words_within_stated_error(spark, small_dir):
    exact = {r.word: r["count"] for r in jobs.word_counts(spark, small_dir).collect()}
    n = sum(exact.values())
    e = 0.001 * n
    got = {r.word: r.estimate for r in jobs.approx_top_words(spark, small_dir).collect()}
    assert len(got) == min(20, len(exact))
    for word, est in got.items():
        assert abs(est - exact[word]) <= e
    c20 = sorted(exact.values(), reverse=True)[19]
    assert all(w in got for w, c in exact.items() if c > c20 + 2 * e)
    assert not [w for w in got if exact[w] < c20 - 2 * e]


def test_approx_distinct_authors_within_five_percent(spark, small_dir):
    posts = jobs.load(spark, small_dir, "posts")
    exact = {
        r.time_slice: r.n
        for r in jobs.P.assign_time_slices(jobs.P.drop_malformed(posts))
        .filter(F.col("time_slice").isNotNull())
        .groupBy("time_slice").agg(F.countDistinct(F.col("user")["screen_name"]).alias("n")).collect()
    }
    got = {r.time_slice: r.authors for r in jobs.approx_distinct_authors_per_slice(spark, small_dir).collect()}
    assert set(got) == set(exact)
    for s, n in exact.items():
        assert abs(got[s] - n) <= 0.05 * n


def test_counter_rates_job_on_table_files(spark, small_dir):
    """The tables' files may carry any modification time (even the epoch itself)."""
    got = [
        (r.kind, r.jvm, r.collector, r.ts.replace(tzinfo=None),
         None if r.value is None else (round(r.value, 9) if r.kind == "cpu_usage" else r.value))
        for r in jobs.stream_counter_rates(spark, small_dir).collect()
    ]
    want = expected_rates(os.path.join(small_dir, "cpu_snapshots.parquet"), os.path.join(small_dir, "memory_snapshots.parquet"))
    want = [(k, j, c, ts.replace(tzinfo=None), v) for k, j, c, ts, v in want]
    assert got and sorted(got, key=repr) == sorted(want, key=repr)


def test_progress_survives_a_restart(spark, small_dir):
    src = os.path.join(small_dir, "feed_lines.parquet")
    paths = split_table(src, 3)
    folder = staged(paths, 1)
    out, ck = _scratch() + "/figures", _scratch() + "/ck"
    schema = spark.read.parquet(src).schema

    def run():
        lines = read_stream(spark, folder, schema=schema, max_files=1)
        run_available(CAP.capture_progress(lines, out, ck))

    run()
    grow(folder, paths, 3)
    run()
    rows = CAP.latest_progress(spark, out).collect()
    assert len(rows) == 1 and tuple(rows[0]) == expected_progress(src)
    assert spark.read.parquet(out).select("batch").distinct().count() == 3
