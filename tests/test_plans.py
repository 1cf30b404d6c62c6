"""Physical plans: batch jobs stay in the JVM and scans read only what they use."""

import pytest

from feedstats import jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")

# Batch jobs whose plans are inspected (jobs that write first are left out: they run on
# being called).
BATCH_JOBS = [
    "drop_malformed", "resolve_retweets", "entity_spans", "tokenize_posts", "assign_time_slices",
    "active_authors", "word_counts", "hashtag_counts", "words_by_author", "words_by_slice",
    "top_words_per_slice", "top_authors_per_word", "top_words", "top_authors", "top_hashtags",
    "nest_rankings", "hashtag_trends_per_slice", "keep_complete_posts", "classify_messages",
    "search_cursors", "match_terms", "match_authors", "match_area", "match_language", "sample_posts",
    "search_posts", "tag_from_prefix", "tag_processes", "select_series", "tag_values", "scope_starts",
    "label_scopes", "run_catalog", "metric_panels", "forward_fill", "gc_runtime", "cpu_usage",
    "unpivot_snapshots", "runnable_samples", "filter_packages", "encode_traces", "trace_counts",
    "trace_stats", "depth_bounds", "select_traces", "decode_traces", "fold_stacks",
    "fold_stacks_by_scope", "peak_stacks", "peak_stack_tree", "exclude_stacks", "dashboard_flame_data",
    "frame_totals", "frame_intervals", "frame_shares", "diff_frames", "matched_share", "call_tree",
    "focus_subtree", "callers_frame_totals", "annotate_frames", "approx_top_words",
    "approx_distinct_authors_per_slice",
]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_python_in_batch_plans(spark, small_dir, name):
    plan = _plan(getattr(jobs, name)(spark, small_dir))
    assert not [n for n in PYTHON_NODES if n in plan]


def test_author_ranking_reads_one_nested_column(spark, small_dir):
    plan = _plan(jobs.top_authors(spark, small_dir))
    schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert schema.startswith("struct<user:struct<screen_name:string>>")


def test_language_filter_reaches_the_scan(spark, small_dir):
    plan = _plan(jobs.match_language(spark, small_dir))
    assert "PushedFilters: [In(lang, [de,fr])]" in plan or "PushedFilters: [In(lang, [fr,de])]" in plan


def test_author_ranking_limits_before_the_shuffle(spark, small_dir):
    plan = _plan(jobs.top_authors_per_word(spark, small_dir))
    assert "WindowGroupLimit" in plan and "Partial" in plan
