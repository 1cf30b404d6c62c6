"""The combined report equals its five parts computed by the separate jobs."""

from pyspark.sql import functions as F

from feedstats import jobs


def _part(df, report, group, group_total, item, count):
    return sorted(
        (report, r[group] if group else None, r[group_total] if group_total else None, r[item], r[count], r["rank"])
        for r in df.collect()
    )


def test_report_equals_its_parts(spark, small_dir):
    got = sorted(tuple(r) for r in jobs.post_report(spark, small_dir).collect())
    per_word = jobs.top_authors_per_word(spark, small_dir)
    first_words = (
        jobs.words_by_author(spark, small_dir).select("word", "total").distinct()
        .orderBy(F.col("total").desc(), F.col("word")).limit(20)
    )
    want = (
        _part(jobs.top_authors(spark, small_dir), "authors", None, None, "screen_name", "total_count")
        + _part(jobs.top_words(spark, small_dir), "words", None, None, "word", "count")
        + _part(jobs.top_hashtags(spark, small_dir), "hashtags", None, None, "word", "count")
        + _part(per_word.join(first_words.select("word"), "word"), "authors_per_word", "word", "total", "screen_name", "count")
        + _part(jobs.top_words_per_slice(spark, small_dir), "words_per_slice", "time_slice", "total_tweets", "word", "count")
    )
    assert got == sorted(want)
