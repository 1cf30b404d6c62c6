"""Entry points: one function per job, each taking ``(spark, tables_dir)``.

``tables_dir`` is a folder holding the raw input tables as ``<name>.parquet``. Every job
reads the whole of its tables and returns a DataFrame; jobs that write (archives, metric
tables, exports, streaming checkpoints) write under a new folder in the cluster's shared
checkpoint folder and return what they wrote.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedstats.functions.text import entity_spans as spans_of
from feedstats.operators import areas as AR
from feedstats.operators import authors as A
from feedstats.operators import frames as FR
from feedstats.operators import history as H
from feedstats.operators import metrics as M
from feedstats.operators import posts as P
from feedstats.operators import reports as R
from feedstats.operators import runs as RN
from feedstats.operators import samples as SM
from feedstats.operators import selection as S
from feedstats.operators import traces as TR
from feedstats.operators import trends as TD
from feedstats.plans.clean_archive import clean_archive
from feedstats.plans.export import folded_profiles
from feedstats.plans.post_report import post_report as run_post_report
from feedstats.session import new_output_dir, stored
from feedstats.sources import feed as FL
from feedstats.sources import metric_tables as MT
from feedstats.sources import search as SP
from feedstats.sources.posts import POST_SCHEMA_DDL
from feedstats.sources.tables import load, table_path
from feedstats.streaming import capture as CAP
from feedstats.streaming import profiles as SPR
from feedstats.streaming import words as SW
from feedstats.streaming.sources import read_stream, run_available

# Parameters of the standard reports.
TOP = 20
AUTHORS_PER_WORD = 5
SLICE_HOURS = 6

# Parameters of the standard selections.
TRACKED_PHRASES = ("kalomira", "big news")
FOLLOWED_IDS = (1100000000, 1100007919)
BOXES = ((-10.0, -20.0, 30.0, 40.0), (45.0, 100.0, 60.0, 150.0))  # south, west, north, east
LANGUAGES = ("fr", "de")
SAMPLE_FRACTION = 0.1
SEARCH_PHRASE = "kalomira"
SEARCH_COUNT = 250

# Parameters of the standard metric views.
SERIES_PATTERN = "^heap\\.total\\."
SERIES_TAGS = {"job": "sessionize"}

# Parameters of the standard profile views.
ALLOWED_PACKAGES = ("com.quillon",)
DENIED_PACKAGES = ("java.io",)
TRACE_DEPTHS = (1, 30)
PEAK_RANGE = ("2026-03-08 00:00:00", "2026-03-15 00:00:00")  # UTC, end excluded
EXCLUDED_STACKS = ("java.lang.Thread.sleep", "", "jdk.internal.misc.Unsafe.park")
EXPORT_EXCLUDED = ("java.lang.Thread.sleep",)
DASHBOARD_JVM = "4711@edge-gw-01"
SEARCH_PATTERN = "FileInputStream"
TREE_PATTERN = ".*TreeWalker\\.visit"
FOCUS_PATH = ("com.quillon.etl.Main.main",)

# Parameters of the capture and the estimates.
CAPTURE_LANGUAGES = ("en",)
TOP_WORDS_ERROR = 0.001
DISTINCT_AUTHORS_RSD = 0.01


def _posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "posts")


def _screen_name():
    return F.col("user")["screen_name"].alias("screen_name")


# -- post cleaning ---------------------------------------------------------------------------

def drop_malformed(spark, tables_dir):
    """Posts with both outer text and created_at present."""
    return P.drop_malformed(_posts(spark, tables_dir)).select("id", "created_at", "text", _screen_name())


def drop_retweets(spark, tables_dir):
    """Originals and quotes only."""
    return P.drop_retweets(_posts(spark, tables_dir)).select("id", _screen_name(), "is_quote_status")


def resolve_retweets(spark, tables_dir):
    """Each post with its original's text and entity lists when it is a retweet."""
    resolved = P.resolve_retweets(_posts(spark, tables_dir))
    c = F.col(P.CONTENT)
    return resolved.select(
        "id", _screen_name(), "created_at", c["text"].alias("text"),
        *[F.when(c[n].isNull(), F.lit(0)).otherwise(F.size(c[n])).cast("int").alias(a)
          for n, a in (("hashtags", "n_hashtags"), ("media", "n_media"),
                       ("urls", "n_urls"), ("user_mentions", "n_mentions"))],
    )


def entity_spans(spark, tables_dir):
    """Entity spans of each resolved post: hashtags, media, urls, mentions."""
    resolved = P.resolve_retweets(_posts(spark, tables_dir))
    c = F.col(P.CONTENT)
    return resolved.filter(c["text"].isNotNull()).select(
        "id", c["text"].alias("text"), spans_of(c).alias("spans")
    )


def tokenize_posts(spark, tables_dir):
    """One row per token of each post, in emission order."""
    return P.tokenize_posts(_posts(spark, tables_dir)).select(
        "id", F.col("position").cast("int"), "token"
    )


def assign_time_slices(spark, tables_dir):
    """The 6-hour wall-clock slice of each well-formed post."""
    posts = P.drop_malformed(_posts(spark, tables_dir))
    return P.assign_time_slices(posts, SLICE_HOURS).select("id", "created_at", "time_slice")


# -- reports ---------------------------------------------------------------------------------

def active_authors(spark, tables_dir):
    """Archived rows per author screen name."""
    return R.active_authors(_posts(spark, tables_dir))


def latest_post_versions(spark, tables_dir):
    """One row per post, its latest delivery; the kept posts are also written whole."""
    latest = P.latest_post_versions(_posts(spark, tables_dir))
    out = new_output_dir(spark, "latest-posts")
    latest.write.parquet(out)
    return spark.read.schema(latest.schema).parquet(out).select(
        "id", "created_at", "text", "lang", F.col("user.id").alias("user_id"),
        F.col("user.screen_name").alias("screen_name"), "retweet_count", "favorite_count", "deliveries",
    )


def word_counts(spark, tables_dir):
    """Occurrences of every token, retweets resolved."""
    return R.word_counts(_posts(spark, tables_dir))


def word_counts_originals_only(spark, tables_dir):
    """Occurrences of every token with retweets ignored."""
    return R.word_counts(_posts(spark, tables_dir), ignore_retweets=True)


def hashtag_counts(spark, tables_dir):
    """Occurrences of every hashtag cut from post texts."""
    return R.hashtag_counts(_posts(spark, tables_dir))


def words_by_author(spark, tables_dir):
    """Occurrences per word and author, with the word's total."""
    return R.words_by_author(_posts(spark, tables_dir))


def posts_per_slice(spark, tables_dir):
    """Posts per 6-hour slice."""
    return R.posts_per_slice(_posts(spark, tables_dir), SLICE_HOURS)


def words_by_slice(spark, tables_dir):
    """Occurrences per 6-hour slice and word, with the slice's post total."""
    return R.words_by_slice(_posts(spark, tables_dir), SLICE_HOURS)


def top_words_per_slice(spark, tables_dir):
    """The 20 most frequent words of each 6-hour slice."""
    posts = _posts(spark, tables_dir)
    counts, totals = R.slice_word_counts(posts, SLICE_HOURS), R.posts_per_slice(posts, SLICE_HOURS)
    return R.top_words_per_slice(counts, TOP, totals)


def top_authors_per_word(spark, tables_dir):
    """The five authors using each word most."""
    return R.top_authors_per_word(R.word_author_counts(_posts(spark, tables_dir)), AUTHORS_PER_WORD)


def nest_authors_per_word(spark, tables_dir):
    """One row per word with its five most frequent authors, the most frequent words first."""
    return R.nest_authors_per_word(top_authors_per_word(spark, tables_dir))


def top_words(spark, tables_dir):
    """The 20 most frequent words."""
    return R.ranked(word_counts(spark, tables_dir), "count", "word", TOP)


def top_authors(spark, tables_dir):
    """The 20 authors with the most archived rows."""
    return R.ranked(active_authors(spark, tables_dir), "total_count", "screen_name", TOP)


def top_hashtags(spark, tables_dir):
    """The 20 most frequent hashtags."""
    return R.ranked(hashtag_counts(spark, tables_dir), "count", "word", TOP)


def nest_rankings(spark, tables_dir):
    """One row per 6-hour slice with its top 20 words in rank order."""
    return R.nest_rankings(top_words_per_slice(spark, tables_dir))


def hashtag_trends_per_slice(spark, tables_dir):
    """The 10 most frequent hashtags of each 6-hour slice."""
    posts = _posts(spark, tables_dir)
    counts, totals = R.slice_word_counts(posts, SLICE_HOURS), R.posts_per_slice(posts, SLICE_HOURS)
    return R.hashtag_trends_per_slice(counts, 10, totals)


def post_report(spark, tables_dir):
    """The five-part batch report over the post archive."""
    return run_post_report(spark, table_path(tables_dir, "posts"))


# -- feed lines and search pages -------------------------------------------------------------

def _lines(spark, tables_dir):
    return load(spark, tables_dir, "feed_lines")


def keep_complete_posts(spark, tables_dir):
    """Feed lines that look like complete posts."""
    return FL.keep_complete_posts(_lines(spark, tables_dir)).select("seq", "value")


def classify_messages(spark, tables_dir):
    """Every feed line labelled by message kind, with its control code."""
    return FL.classify_messages(_lines(spark, tables_dir)).select("seq", "kind", "code")


def parse_feed_posts(spark, tables_dir):
    """Post lines parsed into the declared schema; invalid lines go to a quarantine folder."""
    valid, quarantine = FL.parse_feed_posts(_lines(spark, tables_dir))
    quarantine.write.mode("error").parquet(new_output_dir(spark, "feed-quarantine"))
    p = F.col("post")
    hashtags = p["entities"]["hashtags"]
    return valid.select(
        "seq", p["id"].alias("id"), p["created_at"].alias("created_at"), p["text"].alias("text"),
        p["lang"].alias("lang"), p["user"]["id"].alias("user_id"),
        p["user"]["screen_name"].alias("screen_name"), p["retweeted_status"]["id"].alias("retweeted_id"),
        F.when(hashtags.isNull(), F.lit(0)).otherwise(F.size(hashtags)).cast("int").alias("hashtags"),
    )


def sort_feed(spark, tables_dir):
    """Every feed line by what its keys say it is; posts are archived, broken lines set apart."""
    messages = stored(FL.sort_messages(_lines(spark, tables_dir)), "sorted-feed")
    FL.parsed_posts(messages).write.parquet(new_output_dir(spark, "sorted-posts"))
    messages.filter(F.col("kind") == FL.BROKEN).select("seq", "value").write.parquet(new_output_dir(spark, "broken-lines"))
    return messages.drop("value")


def repair_archive(spark, tables_dir):
    """Complete post lines rewritten to a new archive, with kept and dropped counts."""
    return FL.repair_archive(_lines(spark, tables_dir), new_output_dir(spark, "repaired-archive"))


def unnest_search_pages(spark, tables_dir):
    """One row per status of the saved search pages; the posts are archived as well."""
    pages = load(spark, tables_dir, "search_pages")
    SP.search_posts_archive(pages).write.mode("error").parquet(new_output_dir(spark, "search-archive"))
    s = F.col("status")
    return SP.unnest_search_pages(pages).select(
        "path", F.col("page").cast("int"), F.col("position").cast("int"), s["id"].alias("id"),
        s["created_at"].alias("created_at"), s["text"].alias("text"), s["lang"].alias("lang"),
        s["user"]["screen_name"].alias("screen_name"),
    )


def search_cursors(spark, tables_dir):
    """Resume page and max_id of every saved search."""
    return SP.search_cursors(load(spark, tables_dir, "search_pages"))


# -- selection -------------------------------------------------------------------------------

def match_terms(spark, tables_dir):
    """Posts matching a tracked phrase."""
    return S.match_terms(_posts(spark, tables_dir), TRACKED_PHRASES).select("id", _screen_name(), "phrase")


def match_authors(spark, tables_dir):
    """Posts by followed author ids."""
    return S.match_authors(_posts(spark, tables_dir), FOLLOWED_IDS).select(
        "id", F.col("user")["id"].alias("user_id"), _screen_name()
    )


def match_area(spark, tables_dir):
    """Posts whose point lies in a tracked bounding box."""
    return S.match_area(_posts(spark, tables_dir), BOXES).select("id", "longitude", "latitude")


def area_report(spark, tables_dir):
    """Posts, authors, time span and most frequent words of every watched area."""
    return AR.area_report(_posts(spark, tables_dir), load(spark, tables_dir, "watch_areas"))


def match_language(spark, tables_dir):
    """Posts in the tracked languages."""
    return S.match_language(_posts(spark, tables_dir), LANGUAGES).select("id", "lang")


def sample_posts(spark, tables_dir):
    """A repeatable 10% sample of posts chosen by id."""
    return S.sample_posts(_posts(spark, tables_dir), SAMPLE_FRACTION).select("id", _screen_name())


def search_posts(spark, tables_dir):
    """The first 250 distinct ids matching the search term, newest first, in pages of 100."""
    return S.search_posts(_posts(spark, tables_dir), [SEARCH_PHRASE], SEARCH_COUNT)


# -- metrics ---------------------------------------------------------------------------------

def _points(spark, tables_dir):
    return load(spark, tables_dir, "metric_points")


def expand_gauge_batches(spark, tables_dir):
    """Gauge batches as tagged metric points, also written partitioned by date."""
    points = M.expand_gauge_batches(load(spark, tables_dir, "gauge_batches"))
    out = new_output_dir(spark, "gauge-points")
    MT.write_metric_table(points, out)
    return MT.read_metric_table(spark, out, points.schema).select("ts", "metric", "flat_metric", "value", "pid", "hostname")


def tag_gauge_points(spark, tables_dir):
    """Gauge batches as metric points whose prefix, unsplit, is one tag; written as a table."""
    points = M.tag_gauge_points(load(spark, tables_dir, "gauge_batches"))
    out = new_output_dir(spark, "tagged-gauges")
    MT.write_metric_table(points, out)
    return MT.read_metric_table(spark, out, points.schema)


def tag_from_prefix(spark, tables_dir):
    """Run tags of every distinct metric prefix."""
    return M.tag_from_prefix(load(spark, tables_dir, "gauge_batches"), M.DEFAULT_MAPPING)


def tag_processes(spark, tables_dir):
    """pid and host of every distinct process name."""
    return M.tag_processes(load(spark, tables_dir, "gauge_batches"))


def select_series(spark, tables_dir):
    """heap.total series of the sessionize job, with the prefix stripped."""
    sel = M.select_series(_points(spark, tables_dir), SERIES_PATTERN, SERIES_TAGS)
    return sel.select("series", "ts", "value", M.tag("jvmName").alias("jvm_name"))


def tag_values(spark, tables_dir):
    """Distinct JVM names among stack-trace metrics."""
    return M.tag_values(_points(spark, tables_dir), "jvmName", "cpu.trace.")


def scope_starts(spark, tables_dir):
    """First measurement time per JVM, per host and overall."""
    return M.scope_starts(_points(spark, tables_dir))


def label_scopes(spark, tables_dir):
    """Export label of every profile scope."""
    return M.label_scopes(M.scope_starts(_points(spark, tables_dir)))


def run_catalog(spark, tables_dir):
    """Distinct JVMs under each user, job, flow, stage and phase."""
    return M.run_catalog(_points(spark, tables_dir))


def metric_panels(spark, tables_dir):
    """Memory series arranged into dashboard panels."""
    return M.metric_panels(_points(spark, tables_dir))


def forward_fill(spark, tables_dir):
    """Every point with its series' last known value carried forward."""
    return M.forward_fill(_points(spark, tables_dir))


def gc_runtime(spark, tables_dir):
    """GC time since the previous snapshot per JVM and collector."""
    return M.gc_runtime(load(spark, tables_dir, "memory_snapshots"))


def cpu_usage(spark, tables_dir):
    """JVM CPU usage between consecutive snapshots."""
    return M.cpu_usage(load(spark, tables_dir, "cpu_snapshots"))


def unpivot_snapshots(spark, tables_dir):
    """Memory and CPU snapshots as named gauges."""
    return M.unpivot_snapshots(load(spark, tables_dir, "memory_snapshots"), load(spark, tables_dir, "cpu_snapshots"))


def snapshot_gauge_points(spark, tables_dir):
    """Gauges, GC runtime and CPU usage of the snapshots, written as a metric table."""
    points = M.snapshot_points(load(spark, tables_dir, "memory_snapshots"), load(spark, tables_dir, "cpu_snapshots"))
    out = new_output_dir(spark, "snapshot-points")
    MT.write_metric_table(points, out)
    return MT.read_metric_table(spark, out, points.schema).select("jvm", "ts", "metric", "value")


def export_series(spark, tables_dir):
    """heap.total rows per JVM, host and overall, also written as time;value files."""
    points = _points(spark, tables_dir).filter(
        F.col("metric").startswith("heap.total.") & F.col("value").isNotNull()
    )
    rows = M.series_scopes(points)
    MT.write_series_files(rows, new_output_dir(spark, "series-export"))
    return rows.select("label", "metric", "ts", "value")


# -- stack samples ---------------------------------------------------------------------------

def _samples(spark, tables_dir):
    return load(spark, tables_dir, "stack_samples")


def _sample_rows(df):
    return df.select("jvm", "ts", "thread", F.size("frames").cast("int").alias("depth"))


def runnable_samples(spark, tables_dir):
    """Running threads with a stack, other than the sampler's."""
    return _sample_rows(SM.runnable_samples(_samples(spark, tables_dir)))


def filter_packages(spark, tables_dir):
    """Stacks touching an allowed package and no denied one."""
    return _sample_rows(SM.filter_packages(_samples(spark, tables_dir), ALLOWED_PACKAGES, DENIED_PACKAGES))


def encode_traces(spark, tables_dir):
    """Every sampled stack as a trace metric name."""
    return SM.with_trace(_samples(spark, tables_dir)).select("jvm", "ts", "thread", "trace")


def trace_counts(spark, tables_dir):
    """Kept samples per JVM, one-second interval and stack."""
    return SM.trace_counts(_samples(spark, tables_dir))


def trace_stats(spark, tables_dir):
    """Distinct stacks and summed key length per JVM and interval."""
    return SM.trace_stats(SM.trace_counts(_samples(spark, tables_dir)))


def depth_bounds(spark, tables_dir):
    """Least and greatest stack depth per JVM."""
    return SM.depth_bounds(_samples(spark, tables_dir))


def sample_trace_points(spark, tables_dir):
    """The profiler's trace, depth-bound and size points, written as a metric table."""
    points = SM.sample_trace_points(_samples(spark, tables_dir))
    out = new_output_dir(spark, "trace-points")
    MT.write_metric_table(points, out)
    return MT.read_metric_table(spark, out, points.schema).select("jvm", "ts", "metric", "value")


# -- stored trace points ---------------------------------------------------------------------

def select_traces(spark, tables_dir):
    """Trace points of depth 1 to 30 without depth markers."""
    sel = TR.select_traces(_points(spark, tables_dir), min_depth=TRACE_DEPTHS[0], max_depth=TRACE_DEPTHS[1])
    return sel.select("metric", "ts", "value", "depth", M.tag("jvmName").alias("jvm_name"))


def decode_traces(spark, tables_dir):
    """Root-first folded stack of every trace metric name."""
    return TR.decode_traces(_points(spark, tables_dir))


def fold_stacks(spark, tables_dir):
    """Total samples per decoded stack."""
    return TR.fold_stacks(_points(spark, tables_dir))


def fold_stacks_by_scope(spark, tables_dir):
    """Stack totals per JVM, per host and overall."""
    return TR.fold_stacks_by_scope(_points(spark, tables_dir))


def peak_stacks(spark, tables_dir):
    """Greatest value of each trace metric within one week."""
    return TR.peak_stacks(_points(spark, tables_dir), *_peak_range())


def _peak_range():
    return tuple(dt.datetime.fromisoformat(t).replace(tzinfo=dt.timezone.utc) for t in PEAK_RANGE)


def peak_stack_tree(spark, tables_dir):
    """Peak values per plain dotted stack."""
    return TR.peak_stack_tree(TR.peak_stacks(_points(spark, tables_dir), *_peak_range()))


def exclude_stacks(spark, tables_dir):
    """Folded stacks without those containing a denied substring."""
    return TR.exclude_stacks(TR.fold_stacks(_points(spark, tables_dir)), EXCLUDED_STACKS)


def busy_profiles(spark, tables_dir):
    """CPU profile of each job without idle stacks, also written as folded lines per job."""
    samples = load(spark, tables_dir, "stack_samples")
    profiles = stored(TR.busy_profiles(_points(spark, tables_dir), samples), "busy-profiles")
    label = F.concat_ws("_", F.coalesce("username", F.lit("None")), F.coalesce("job", F.lit("None")))
    lines = TR.count_lines(profiles.withColumn("label", label).withColumn("total", F.col("samples")))
    FR.write_folded(lines.select("label", "stack", "count"), new_output_dir(spark, "busy-profile-lines"))
    return profiles


def dashboard_flame_data(spark, tables_dir):
    """Summed stacks of one JVM, as the dashboard requests them."""
    points = _points(spark, tables_dir).filter(F.coalesce(M.tag("jvmName") == DASHBOARD_JVM, F.lit(False)))
    return TR.fold_stacks(points)


def write_folded_stacks(spark, tables_dir):
    """Folded stacks per JVM written as sorted 'stack count' files, one per JVM."""
    by_scope = TR.fold_stacks_by_scope(_points(spark, tables_dir)).filter(F.col("scope") == "jvm")
    label = F.concat(F.coalesce("hostname", F.lit("None")), F.lit("_"), F.coalesce("pid", F.lit("None")))
    rows = TR.count_lines(by_scope.withColumn("label", label)).select("label", "stack", "count")
    out = new_output_dir(spark, "folded-jvm")
    FR.write_folded(rows, out)
    return FR.read_folded(spark, out)


def export_folded_profiles(spark, tables_dir):
    """Folded profiles per JVM, host and overall, named by scope and first time, written out."""
    out = new_output_dir(spark, "folded-export")
    FR.write_folded(folded_profiles(_points(spark, tables_dir), EXPORT_EXCLUDED), out)
    return FR.read_folded(spark, out)


# -- folded profiles -------------------------------------------------------------------------

def _stacks(spark, tables_dir):
    stacks, _ = FR.read_folded_stacks(load(spark, tables_dir, "folded_lines"))
    return stacks


def read_folded_stacks(spark, tables_dir):
    """Valid folded lines as frame arrays; invalid-line counts per profile are written out."""
    stacks, invalid = FR.read_folded_stacks(load(spark, tables_dir, "folded_lines"))
    invalid.write.mode("error").parquet(new_output_dir(spark, "folded-invalid"))
    return stacks


def frame_totals(spark, tables_dir):
    """Inclusive samples of every frame path."""
    return FR.frame_totals(_stacks(spark, tables_dir))


def frame_intervals(spark, tables_dir):
    """Start and end of every frame path."""
    return FR.frame_intervals(_stacks(spark, tables_dir))


def frame_shares(spark, tables_dir):
    """Percent of the profile total per frame path, pruned below the minimum width."""
    return FR.frame_shares(FR.frame_totals(_stacks(spark, tables_dir)))


def flame_graph_frames(spark, tables_dir):
    """Flame-graph frame table of each profile; invalid-line counts are written out."""
    stacks, invalid = FR.read_folded_stacks(load(spark, tables_dir, "folded_lines"))
    invalid.write.mode("error").parquet(new_output_dir(spark, "flame-invalid"))
    return FR.flame_graph_frames(stacks)


def diff_frames(spark, tables_dir):
    """Differential frame table of two-count profiles."""
    return FR.diff_frames(_stacks(spark, tables_dir))


def matched_share(spark, tables_dir):
    """Share of samples under frames matching the search pattern."""
    return FR.matched_share(_stacks(spark, tables_dir), SEARCH_PATTERN)


def call_tree(spark, tables_dir):
    """Distinct call paths of stacks matching the tree pattern, depth first (path order)."""
    return FR.call_tree(_stacks(spark, tables_dir), TREE_PATTERN).orderBy("profile", "path")


def focus_subtree(spark, tables_dir):
    """Zoom on one frame with shares relative to it."""
    return FR.focus_subtree(FR.frame_totals(_stacks(spark, tables_dir)), FOCUS_PATH)


def callers_frame_totals(spark, tables_dir):
    """Frame totals of the reversed stacks."""
    return FR.callers_frame_totals(_stacks(spark, tables_dir))


def annotate_frames(spark, tables_dir):
    """Frame paths with the display attributes of their last frame."""
    return FR.annotate_frames(FR.frame_totals(_stacks(spark, tables_dir)), load(spark, tables_dir, "frame_attrs"))


# -- streams ---------------------------------------------------------------------------------

def capture_stream(spark, tables_dir):
    """Archive the selected complete posts of the feed, exactly once, and return the archive.

    Carriage returns inside a line, which the archive keeps, are left out here.
    """
    base = new_output_dir(spark, "capture")
    lines = read_stream(spark, table_path(tables_dir, "feed_lines"))
    query = CAP.capture_stream(
        lines, f"{base}/archive", f"{base}/checkpoint",
        phrases=TRACKED_PHRASES, follow=FOLLOWED_IDS, languages=CAPTURE_LANGUAGES,
    )
    run_available(query)
    archive = CAP.read_archive(spark, f"{base}/archive")
    return archive.withColumn("value", F.regexp_replace("value", "\\r", ""))


def capture_sample_stream(spark, tables_dir):
    """Archive a 10% sample of the feed's complete posts, exactly once, and return the archive."""
    base = new_output_dir(spark, "capture-sample")
    lines = read_stream(spark, table_path(tables_dir, "feed_lines"))
    run_available(CAP.capture_stream(lines, f"{base}/archive", f"{base}/checkpoint", sample=SAMPLE_FRACTION))
    return CAP.read_archive(spark, f"{base}/archive")


def capture_progress(spark, tables_dir):
    """Running figures of the capture after the whole feed has been read."""
    base = new_output_dir(spark, "capture-progress")
    lines = read_stream(spark, table_path(tables_dir, "feed_lines"))
    run_available(CAP.capture_progress(lines, f"{base}/figures", f"{base}/checkpoint"))
    return CAP.latest_progress(spark, f"{base}/figures")


def stream_trace_counts(spark, tables_dir):
    """Per-second trace counts from the sample stream, with the shutdown flush."""
    base = new_output_dir(spark, "trace-stream")
    samples = read_stream(spark, table_path(tables_dir, "stack_samples"))
    query = SPR.stream_trace_counts(samples, f"{base}/counts", f"{base}/checkpoint")
    SPR.run_trace_counts(spark, query, f"{base}/counts", f"{base}/checkpoint")
    return SPR.read_trace_counts(spark, f"{base}/counts")


def stream_counter_rates(spark, tables_dir):
    """CPU usage and GC runtime computed from the snapshot streams."""
    base = new_output_dir(spark, "counter-rates")
    cpu = read_stream(spark, table_path(tables_dir, "cpu_snapshots"))
    memory = read_stream(spark, table_path(tables_dir, "memory_snapshots"))
    run_available(SPR.stream_counter_rates(cpu, memory, f"{base}/rates", f"{base}/checkpoint"))
    return spark.read.schema(SPR.RATE_COLUMNS).parquet(f"{base}/rates").select("kind", "jvm", "collector", "ts", "value")


def stream_words_by_slice(spark, tables_dir):
    """Word counts per 6-hour slice kept up to date from the post stream."""
    base = new_output_dir(spark, "slice-words")
    posts = read_stream(spark, table_path(tables_dir, "posts"), schema=POST_SCHEMA_DDL)
    run_available(SW.stream_words_by_slice(posts, f"{base}/changes", f"{base}/checkpoint", SLICE_HOURS))
    return SW.current_words_by_slice(spark, f"{base}/changes", f"{base}/checkpoint")


# -- estimates -------------------------------------------------------------------------------

def approx_top_words(spark, tables_dir):
    """The 20 most frequent words from a bounded-memory frequent-items sketch."""
    return R.approx_top_words(_posts(spark, tables_dir), TOP, TOP_WORDS_ERROR)


def approx_distinct_authors_per_slice(spark, tables_dir):
    """Estimated distinct authors per 6-hour slice (HyperLogLog++)."""
    return R.approx_distinct_authors_per_slice(_posts(spark, tables_dir), SLICE_HOURS, DISTINCT_AUTHORS_RSD)


# -- report and flame-graph options ----------------------------------------------------------

def hashtag_counts_originals_only(spark, tables_dir):
    """Occurrences of every hashtag with retweets ignored."""
    return R.hashtag_counts(_posts(spark, tables_dir), ignore_retweets=True)


def top_authors_per_word_originals_only(spark, tables_dir):
    """The five authors using each word most, retweets ignored."""
    pairs = R.word_author_counts(_posts(spark, tables_dir), ignore_retweets=True)
    return R.top_authors_per_word(pairs, AUTHORS_PER_WORD)


def words_by_slice_originals_only(spark, tables_dir):
    """Occurrences per 6-hour slice and word with retweets ignored, posts and totals alike."""
    return R.words_by_slice(_posts(spark, tables_dir), SLICE_HOURS, ignore_retweets=True)


def diff_frames_negated(spark, tables_dir):
    """Differential frame table with deltas negated and given as percent of the profile."""
    return FR.diff_shares(_stacks(spark, tables_dir), negate=True)


def callers_flame_graph_frames(spark, tables_dir):
    """Flame-graph frame table of the reversed stacks (callers view), with intervals."""
    return FR.flame_graph_frames(_stacks(spark, tables_dir), reverse=True)


# -- authors, retweets and the cleaned archive -----------------------------------------------

def author_renames(spark, tables_dir):
    """Authors seen under several screen names, with their first and last one."""
    return A.author_renames(_posts(spark, tables_dir))


def retweet_reach(spark, tables_dir):
    """How far and how long each original was retweeted."""
    return A.retweet_reach(_posts(spark, tables_dir))


def influential_authors(spark, tables_dir):
    """Authors scored by who retweets them."""
    return A.influential_authors(_posts(spark, tables_dir))


def late_post_share(spark, tables_dir):
    """Share of each 6-hour slice's posts that arrived an hour or a day late."""
    return FL.late_post_share(_lines(spark, tables_dir), SLICE_HOURS)


def build_clean_archive(spark, tables_dir):
    """Archive, feed and search results as one new archive, with notices applied."""
    archive = clean_archive(_posts(spark, tables_dir), _lines(spark, tables_dir), load(spark, tables_dir, "search_pages"))
    out = new_output_dir(spark, "clean-archive")
    archive.write.parquet(out)
    return spark.read.schema(archive.schema).parquet(out).select(
        "id", "created_at", "text", "lang", F.col("user.id").alias("user_id"),
        F.col("user.screen_name").alias("screen_name"), "retweet_count", "favorite_count",
        *P.point(F.col("coordinates.coordinates")), "sources",
    )


def capture_area_stream(spark, tables_dir):
    """Archive the feed's posts from the watched areas, exactly once, and return the archive."""
    base = new_output_dir(spark, "capture-areas")
    lines = read_stream(spark, table_path(tables_dir, "feed_lines"))
    boxes, place_ids = CAP.watched_areas(load(spark, tables_dir, "watch_areas"))
    run_available(CAP.capture_stream(lines, f"{base}/archive", f"{base}/checkpoint", boxes=boxes, place_ids=place_ids))
    return CAP.with_location(CAP.read_archive(spark, f"{base}/archive"))


# -- runs ------------------------------------------------------------------------------------

def run_flame_data(spark, tables_dir):
    """Stacks with plain line numbers and their samples, per run."""
    return RN.run_flame_data(_points(spark, tables_dir))


def job_hot_methods(spark, tables_dir):
    """Samples of each job per method, in itself and with all it calls."""
    return RN.job_hot_methods(_points(spark, tables_dir))


def diff_latest_runs(spark, tables_dir):
    """Stacks of each job's two latest runs, also written as two-count lines per job."""
    diff = RN.diff_latest_runs(_points(spark, tables_dir))
    out = new_output_dir(spark, "run-diff")
    diff.write.parquet(f"{out}/stacks")
    diff = spark.read.schema(diff.schema).parquet(f"{out}/stacks")
    FR.write_folded(RN.diff_lines(diff), f"{out}/lines")
    return diff.select("username", "job", "before_flow", "after_flow", "stack", "before", "after")


def run_resources(spark, tables_dir):
    """JVMs, time span, heap, GC time and CPU load of every run."""
    return RN.run_resources(_points(spark, tables_dir))


# -- histories and trends --------------------------------------------------------------------

def roll_up_metrics(spark, tables_dir):
    """All stored points as one row per series and day, written as a metric table."""
    days = H.roll_up_metrics(_points(spark, tables_dir))
    out = new_output_dir(spark, "daily-metrics")
    MT.write_metric_table(days, out, ts="day")
    return MT.read_metric_table(spark, out, days.schema)


def memory_leaks(spark, tables_dir):
    """How fast the heap of every JVM grows between restarts, and when it will be full."""
    return H.memory_leaks(load(spark, tables_dir, "memory_snapshots"))


def trending_words(spark, tables_dir):
    """The 20 words of each 6-hour slice that are used far more than in all slices before it."""
    return TD.trending_words(_posts(spark, tables_dir), SLICE_HOURS, TOP)


def suggest_track_terms(spark, tables_dir):
    """Terms that posts matching the tracked phrases have more often than others."""
    return TD.suggest_track_terms(_posts(spark, tables_dir), TRACKED_PHRASES)
