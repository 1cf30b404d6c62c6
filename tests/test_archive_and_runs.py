"""Author, retweet and run reports, late posts and the merged archive against plain Python."""

import datetime as dt
import json
import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from feedstats import jobs
from feedstats.operators import authors as A
from feedstats.operators import frames as FR
from feedstats.operators import runs as RN
from feedstats.plans.clean_archive import clean_archive
from feedstats.session import new_output_dir
from feedstats.sources.posts import POST_SCHEMA_DDL

POSTS = (
    "id bigint, created_at string, user struct<id: bigint, screen_name: string>, retweeted_status struct<id: bigint,"
    " text: string, retweet_count: bigint, user: struct<id: bigint, screen_name: string>>"
)
RUN = ("username", "job", "flow", "stage", "phase")


def instant(text):
    try:
        return dt.datetime.strptime(text, "%a %b %d %H:%M:%S %z %Y")
    except (TypeError, ValueError):
        return None


def test_renamed_authors(spark):
    # Made-up authors; the offsets turn the order of the first two times round.
    rows = [
        (1, "Sun Mar 01 12:00:00 +0000 2026", (7, "b"), None),
        (2, "Sun Mar 01 13:00:00 +0200 2026", (7, "a"), None),
        (3, "unreadable", (7, "c"), None),
        (3, "unreadable", (7, "c"), None),
        (4, None, (8, "x"), None),
        (5, None, (8, "X"), None),
        (6, "Sun Mar 01 12:00:00 +0000 2026", (9, "same"), None),
        (7, "Sun Mar 01 12:00:00 +0000 2026", (None, "nobody"), None),
        (8, "Sun Mar 01 12:00:00 +0000 2026", None, None),
    ]
    got = A.author_renames(spark.createDataFrame(rows, POSTS)).collect()
    assert sorted(map(tuple, got)) == [(7, 3, "a", "b", 4), (8, 2, None, None, 2)]


def test_retweet_reach(spark):
    # Made-up retweets of the posts 1 and 2.
    first, second = (1, "one", 5, (70, "o")), (1, "one", 9, (70, "o"))
    rows = [
        (10, "Sun Mar 01 12:00:00 +0000 2026", (7, "b"), first),
        (10, "Sun Mar 01 12:00:00 +0000 2026", (7, "b"), second),
        (11, "Sun Mar 01 12:30:00 +0100 2026", (7, "b"), first),
        (12, None, (None, None), first),
        (13, "never", None, (2, None, None, None)),
        (14, "Sun Mar 01 12:00:00 +0000 2026", (7, "b"), None),
    ]
    got = {r.post_id: r for r in A.retweet_reach(spark.createDataFrame(rows, POSTS)).collect()}
    utc = [t.astimezone(dt.timezone.utc).strftime("%H:%M") for t in (got[1].first_retweet, got[1].last_retweet)]
    assert (got[1].retweets, got[1].retweeters, got[1].reported, got[1].screen_name, got[1].text) == (3, 1, 9, "o", "one")
    assert utc == ["11:30", "12:00"]
    assert tuple(got[2]) == (2, None, None, 1, 0, None, None, None) and len(got) == 2


def test_influence(spark):
    # Made-up retweets as (post, by, of): a ring, one who retweets nobody and a repeated delivery.
    made = [(1, 1, 2), (2, 2, 3), (3, 3, 1), (4, 1, 4), (4, 1, 4), (5, 1, 4), (6, 5, 1), (7, 5, 5)]
    rows = [(post, None, (by, None), (90 + post, None, None, (of, None))) for post, by, of in made]
    got = {r.user_id: r for r in A.influential_authors(spark.createDataFrame(rows, POSTS)).collect()}
    weights = Counter((by, of) for _, by, of in set(made) if by != of)
    people = sorted({p for pair in weights for p in pair})
    passed = {p: sum(w for (by, _), w in weights.items() if by == p) for p in people}
    scores = dict.fromkeys(people, 1 / len(people))
    for _ in range(200):
        idle = sum(scores[p] for p in people if not passed[p])
        scores = {
            p: 0.15 / len(people)
            + 0.85 * (sum(scores[by] * w / passed[by] for (by, of), w in weights.items() if of == p) + idle / len(people))
            for p in people
        }
    assert {p: r.score for p, r in got.items()} == pytest.approx(scores, rel=1e-3)
    assert {p: r.retweeted_by for p, r in got.items()} == {p: sum(of == p for _, of in weights) for p in people}
    assert A.influential_authors(spark.createDataFrame([], POSTS)).count() == 0


def feed(spark, small_dir):
    """(row, post) of every line that holds one post."""
    for row in spark.read.parquet(f"{small_dir}/feed_lines.parquet").collect():
        if row.value is not None and row.value.startswith('{"created_at"'):
            try:
                yield row, json.loads(row.value)
            except ValueError:
                pass


def test_late_posts(spark, small_dir):
    wanted = defaultdict(lambda: [0, 0, 0])
    for row, post in feed(spark, small_dir):
        if written := instant(post.get("created_at")):
            start = written.replace(hour=written.hour // 6 * 6, minute=0, second=0, tzinfo=None)
            label = f"{start:%Y-%m-%d %H:%M} - {start + dt.timedelta(minutes=359):%Y-%m-%d %H:%M}"
            hours = (row.received_at.astimezone(dt.timezone.utc) - written) / dt.timedelta(hours=1)
            wanted[label] = [a + b for a, b in zip(wanted[label], (1, 1 <= hours < 24, hours >= 24))]
    got = jobs.late_post_share(spark, small_dir).collect()
    assert {r.time_slice: [r.posts, r.late_hours, r.late_days] for r in got} == wanted
    assert all(r.late_share == pytest.approx((r.late_hours + r.late_days) / r.posts) for r in got)


def test_watched_areas(spark, small_dir):
    areas = spark.read.parquet(f"{small_dir}/watch_areas.parquet").collect()

    def inside(post):
        x, y = ((post.get("coordinates") or {}).get("coordinates") or [None, None])[:2]
        place = (post.get("place") or {}).get("id")
        return any(
            (x is not None and None not in a[1:5] and a.south <= y <= a.north and a.west <= x <= a.east)
            or (place is not None and place == a.place_id)
            for a in areas
        )

    wanted = sorted(row.seq for row, post in feed(spark, small_dir) if inside(post))
    got = jobs.capture_area_stream(spark, small_dir).collect()
    assert sorted(r.seq for r in got) == wanted and wanted


def test_clean_archive(spark, small_dir):
    sources = defaultdict(set)
    most = defaultdict(lambda: (-1, -1))

    def add(name, key, *counts):
        sources[key].add(name)
        most[key] = max(most[key], tuple(-1 if c is None else c for c in counts))

    for r in spark.read.parquet(f"{small_dir}/posts.parquet").select("id", "retweet_count", "favorite_count").collect():
        add("archive", *r)
    for _, post in feed(spark, small_dir):
        add("feed", post.get("id"), post.get("retweet_count"), post.get("favorite_count"))
    for page in spark.read.parquet(f"{small_dir}/search_pages.parquet").select("statuses").collect():
        for s in page.statuses or []:
            add("search", s.id, s.retweet_count, s.favorite_count)
    deleted, withdrawn = set(), defaultdict(int)
    for row in spark.read.parquet(f"{small_dir}/feed_lines.parquet").select("value").collect():
        if (row.value or "").startswith(('{"delete"', '{"scrub_geo"')):
            notice = json.loads(row.value)
            if "delete" in notice:
                deleted.add(notice["delete"]["status"]["id"])
            else:
                geo = notice["scrub_geo"]
                withdrawn[geo["user_id"]] = max(withdrawn[geo["user_id"]], geo["up_to_status_id"])
    got = jobs.build_clean_archive(spark, small_dir).collect()
    assert {r.id: set(r.sources) for r in got} == {k: v for k, v in sources.items() if k is not None and k not in deleted}
    assert len(got) == len({r.id for r in got})
    for r in got:
        assert tuple(-1 if c is None else c for c in (r.retweet_count, r.favorite_count)) == most[r.id]
        assert r.longitude is None or withdrawn.get(r.user_id, -1) < r.id


def test_withdrawn_locations_leave_embedded_posts_too(spark, small_dir):
    # Made-up posts: user 5 has withdrawn the locations of all posts up to 20.
    def post(key, user, **more):
        return {"id": key, "user": {"id": user}, "place": {"id": f"p{key}"}, "coordinates": {"coordinates": [1.0, 2.0]}, **more}

    made = [
        post(10, 5), post(30, 5), post(31, 6, retweeted_status=post(10, 5)), post(32, 6, quoted_status=post(20, 5)),
        post(33, 5, retweeted_status=post(21, 5), quoted_status=post(11, 6)), post(34, None),
    ]
    posts = spark.createDataFrame([(json.dumps(p),) for p in made], "value string").select(
        F.from_json("value", POST_SCHEMA_DDL).alias("post")
    ).select("post.*")
    notice = json.dumps({"scrub_geo": {"user_id": 5, "up_to_status_id": 20}}, separators=(",", ":"))
    lines = spark.read.parquet(f"{small_dir}/feed_lines.parquet").limit(0)
    lines = lines.unionByName(spark.createDataFrame([(notice,)], "value string"), allowMissingColumns=True)
    pages = spark.read.parquet(f"{small_dir}/search_pages.parquet").limit(0)

    def places(r):
        found = [r, r.retweeted_status, r.quoted_status]
        assert all((p.place is None) == (p.coordinates is None) for p in found if p)
        return [p and p.place and p.place.id for p in found]

    assert {r.id: places(r) for r in clean_archive(posts, lines, pages).collect()} == {
        10: [None, None, None], 30: ["p30", None, None], 31: ["p31", None, None], 32: ["p32", None, None],
        33: ["p33", "p21", "p11"], 34: ["p34", None, None],
    }


def traces(spark, small_dir):
    """(tags, frames root first, value, time) of the stored stacks."""
    for p in spark.read.parquet(f"{small_dir}/metric_points.parquet").collect():
        rest = p.metric.removeprefix("cpu.trace.")
        if rest != p.metric and not rest.isdecimal() and p.value is not None:
            yield p.tags or {}, p.metric.replace("cpu.trace.", "").split(".")[::-1], p.value, p.ts


def test_run_flame_data(spark, small_dir):
    wanted = Counter()
    for tags, frames, value, _ in traces(spark, small_dir):
        stack = ",".join(":".join((f if "-" in f else "-" + f).rsplit("-", 1)) for f in frames)
        wanted[(*map(tags.get, RUN), stack.replace("-", "."))] += value
    got = {tuple(r)[:6]: r.samples for r in jobs.run_flame_data(spark, small_dir).collect()}
    assert got == {k: math.floor(v + 0.5) for k, v in wanted.items()}


def test_hot_methods(spark, small_dir):
    own, total, whole = Counter(), Counter(), Counter()
    for tags, frames, value, _ in traces(spark, small_dir):
        job = tags.get("username"), tags.get("job")
        methods = [(f.rsplit("-", 1)[0] if "-" in f else f).removesuffix("-").replace("-", ".") for f in frames]
        own[(*job, methods[-1])] += value
        total.update({(*job, m): value for m in set(methods)})
        whole[job] += value
    got = {(r.username, r.job, r.method): r for r in jobs.job_hot_methods(spark, small_dir).collect()}
    assert {k: r.total for k, r in got.items()} == pytest.approx(dict(total))
    assert {k: r.self for k, r in got.items()} == pytest.approx({k: own[k] for k in total})
    assert {k: r.percent for k, r in got.items()} == pytest.approx({k: 100 * v / whole[k[:2]] for k, v in total.items()})


def test_latest_runs(spark, small_dir):
    start, total = {}, Counter()
    for tags, _, value, ts in traces(spark, small_dir):
        run = tags.get("username"), tags.get("job"), tags.get("flow")
        if None not in run:
            start[run] = min(start.get(run, ts), ts)
            total[run] += value
    flows = defaultdict(list)
    for run in sorted(start, key=lambda r: (start[r], r[2])):
        flows[run[:2]].append(run[2])
    diff = jobs.diff_latest_runs(spark, small_dir)
    before, after = Counter(), Counter()
    for r in diff.collect():
        before[r.username, r.job, r.before_flow] += r.before
        after[r.username, r.job, r.after_flow] += r.after
    pairs = {job: f[-2:] for job, f in flows.items() if len(f) > 1}
    assert before == pytest.approx({(*job, f[0]): total[(*job, f[0])] for job, f in pairs.items()})
    assert after == pytest.approx({(*job, f[1]): total[(*job, f[1])] for job, f in pairs.items()})

    out = new_output_dir(spark, "diff-lines")
    FR.write_folded(RN.diff_lines(diff), out)
    lines = spark.read.schema("line string, label string").text(out).withColumnRenamed("label", "profile")
    read = FR.read_folded_stacks(lines)[0].collect()
    assert sorted((r.baseline, r.samples) for r in read) == sorted((r.before, r.after) for r in diff.collect())


def test_run_resources(spark, small_dir):
    runs = defaultdict(list)
    for p in spark.read.parquet(f"{small_dir}/metric_points.parquet").collect():
        runs[tuple((p.tags or {}).get(t) for t in RUN)].append(p)
    got = {tuple(r)[:5]: tuple(r)[5:] for r in jobs.run_resources(spark, small_dir).collect()}
    assert got.keys() == runs.keys()
    for run, points in runs.items():
        def values(test):
            return [p.value for p in points if p.value is not None and test(p.metric)]

        load, gc = values("jvm.cpu.load".__eq__), values(lambda m: m.startswith("gc.") and m.endswith(".runtime"))
        wanted = (
            len({p.tags["jvmName"] for p in points if p.tags and p.tags.get("jvmName")}),
            min(p.ts for p in points), max(p.ts for p in points),
            max(values("heap.total.used".__eq__), default=None), max(values("heap.total.max".__eq__), default=None),
        )
        assert got[run][:5] == wanted
        assert got[run][5:] == (pytest.approx(sum(gc)) if gc else None, pytest.approx(sum(load) / len(load)) if load else None)
