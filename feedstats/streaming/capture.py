"""Capturing the live feed: an exactly-once archive of selected posts, and running figures.

``capture_stream`` labels every line, keeps complete post lines that parse as one JSON
object and match the selection, and appends them (with the control-message labels) to an
archive through Spark's file sink: its metadata log and the checkpoint make a restart
neither lose nor repeat lines. ``capture_progress`` keeps the running figures of the
capture in one global streaming aggregate (a single row of state).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedstats.functions.text import entity_spans as spans_of
from feedstats.functions.text import let, tokenize
from feedstats.operators.posts import point
from feedstats.operators.selection import first_matching_phrase, in_boxes, in_sample, terms
from feedstats.sources.feed import describe_message, is_complete_post, is_one_object, message_code, message_kind, strip_cr
from feedstats.sources.posts import POST_SCHEMA_DDL

ARCHIVE_COLUMNS = (
    "seq bigint, code string, id bigint, screen_name string, created_at string, value string, kind string"
)


def selection(
    post: Column,
    phrases: Sequence[str] = (),
    follow: Sequence[int] = (),
    boxes: Sequence[tuple[float, float, float, float]] = (),
    place_ids: Sequence[str] = (),
    languages: Sequence[str] = (),
    sample: float | None = None,
) -> Column:
    """The capture's selection on a parsed post: (terms, authors, area or sample) and language."""
    test = F.lit(False) if sample is None else in_sample(post["id"], sample)
    if phrases:
        rt = post["retweeted_status"]
        text = F.when(rt.isNull(), post["text"]).otherwise(rt["text"])
        entities = F.when(rt.isNull(), post["entities"]).otherwise(rt["entities"])
        well_formed = post["text"].isNotNull() & post["created_at"].isNotNull()
        phrase = first_matching_phrase(terms(tokenize(text, spans_of(entities))), phrases)
        test = test | (well_formed & phrase.isNotNull())
    if follow:
        test = test | F.coalesce(post["user"]["id"].isin(list(follow)), F.lit(False))
    if boxes or place_ids:
        point = post["coordinates"]["coordinates"]
        has_point = F.coalesce(F.size(point) >= 2, F.lit(False))
        area = has_point & in_boxes(F.get(point, 0), F.get(point, 1), boxes) if boxes else F.lit(False)
        if place_ids:
            area = area | post["place"]["id"].isin(list(place_ids))
        test = test | F.coalesce(area, F.lit(False))
    if languages:
        test = test & F.coalesce(post["lang"].isin(list(languages)), F.lit(False))
    return F.coalesce(test, F.lit(False))


def capture_rows(lines: DataFrame, **select) -> DataFrame:
    """Labelled lines to archive: selected complete posts plus every non-post line's label.

    Each post line is parsed once into a column; the selection reads that column.
    """
    kind = message_kind(F.col("value"))
    is_post = (kind == "post") & is_complete_post(F.col("value"))
    labelled = lines.select(
        "seq", "value", kind.alias("kind"),
        F.when(is_post & is_one_object(F.col("value")), F.from_json(strip_cr(F.col("value")), POST_SCHEMA_DDL)).alias("post"),
    )
    post = F.col("post")
    # Bound once: the optimizer may push this filter below the parse and inline it.
    chosen = let(post, lambda p: p.isNotNull() & selection(p, **select))
    keep = F.when(F.col("kind") == "post", chosen)
    return labelled.filter(keep.otherwise(F.lit(True))).select(
        "seq",
        "kind",
        message_code(F.col("value"), F.col("kind")).alias("code"),
        post["id"].alias("id"),
        post["user"]["screen_name"].alias("screen_name"),
        post["created_at"].alias("created_at"),
        strip_cr(F.col("value")).alias("value"),
    )


def capture_stream(
    lines: DataFrame,
    archive_dir: str,
    checkpoint_dir: str,
    phrases: Sequence[str] = (),
    follow: Sequence[int] = (),
    boxes: Sequence[tuple[float, float, float, float]] = (),
    place_ids: Sequence[str] = (),
    languages: Sequence[str] = (),
    sample: float | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start archiving the selected posts of a stream of feed lines ``(seq, value, ...)``.

    Terms, followed authors, an area or the share of posts to sample must be given. The archive is partitioned by
    ``kind``; its ``kind=post`` part holds the selected posts.
    """
    if not (phrases or follow or boxes or place_ids or sample):
        raise ValueError("capture needs tracked terms, followed authors, an area or a sample")
    rows = capture_rows(
        lines, phrases=phrases, follow=follow, boxes=boxes, place_ids=place_ids, languages=languages,
        sample=sample,
    )
    writer = (
        rows.writeStream.format("parquet")
        .option("path", archive_dir)
        .option("checkpointLocation", checkpoint_dir)
        .partitionBy("kind")
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_archive(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Archived posts (through the sink's log, so only committed files are read)."""
    return spark.read.schema(ARCHIVE_COLUMNS).parquet(archive_dir).filter(F.col("kind") == "post").select(
        "seq", "id", "screen_name", "created_at", "value"
    )


def watched_areas(areas: DataFrame) -> tuple[list[tuple[float, float, float, float]], list[str]]:
    """The boxes (south, west, north, east) and place ids of a table of areas, a short list that
    people keep. A box that lacks a bound is left out."""
    rows = areas.select("south", "west", "north", "east", "place_id").distinct().collect()
    return [tuple(r[:4]) for r in rows if None not in r[:4]], [r.place_id for r in rows if r.place_id is not None]


def with_location(archive: DataFrame) -> DataFrame:
    """Archived posts with the point and place that their lines name."""
    named = F.from_json("value", "coordinates struct<coordinates: array<double>>, place struct<id: string>")
    return archive.withColumn("named", named).select(
        "seq", "id", "screen_name", "created_at", *point(F.col("named.coordinates.coordinates")),
        F.col("named.place.id").alias("place_id"), "value",
    )


def progress_figures(lines: DataFrame, seed_posts: int = 0) -> DataFrame:
    """One row of running figures: posts, bytes, latest author, latest control message."""
    value = F.col("value")
    kind = message_kind(value)
    passing = is_complete_post(value)
    author = F.from_json(strip_cr(value), "user struct<screen_name: string>")
    author_name = F.when(is_one_object(value), author["user"]["screen_name"])
    control = describe_message(kind, message_code(value, kind))
    figures = lines.agg(
        F.count_if(passing).alias("posts"),
        F.coalesce(F.sum(F.when(passing, F.octet_length(strip_cr(value)) + 1)), F.lit(0)).alias("bytes"),
        F.max(F.when(passing, F.struct(F.col("seq"), author_name.alias("a")))).alias("_author"),
        F.max(F.when(kind != "post", F.struct(F.col("seq"), control.alias("c")))).alias("_control"),
    )
    return figures.select(
        (F.col("posts") + F.lit(seed_posts)).cast("bigint").alias("posts"),
        F.col("bytes").cast("bigint").alias("bytes"),
        F.col("_author")["a"].alias("latest_author"),
        F.col("_control")["c"].alias("latest_control"),
    )


def seed_count(spark: SparkSession, seed_archive: str, path: str) -> int:
    """Lines of the seed archive, counted at the first start and kept in ``path`` since.

    The archive may have grown by posts that the stream has counted itself.
    """
    try:
        return spark.read.schema("posts bigint").parquet(path).first().posts
    except AnalysisException:  # the first start
        lines = spark.read.option("lineSep", "\n").text(seed_archive)
        lines.agg(F.count(F.lit(1)).alias("posts")).write.parquet(path)
        return seed_count(spark, seed_archive, path)


def capture_progress(
    lines: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    seed_archive: str | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep the capture's figures up to date; each micro-batch writes the current row.

    ``seed_archive`` names an existing text archive whose lines count as posts already
    captured. Figures of batch ``n`` go to ``out_dir/batch=n`` (rewritten if the batch is
    replayed after a restart).
    """
    spark = lines.sparkSession
    seed = seed_count(spark, seed_archive, f"{checkpoint_dir}-seed") if seed_archive else 0

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.coalesce(1).write.mode("overwrite").parquet(f"{out_dir}/batch={batch_id}")

    writer = (
        progress_figures(lines, seed).writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(publish)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def latest_progress(spark: SparkSession, out_dir: str) -> DataFrame:
    """The figures written by the latest micro-batch."""
    figures = spark.read.parquet(out_dir)
    last = figures.agg(F.max("batch").alias("batch"))
    return figures.join(last, "batch").select("posts", "bytes", "latest_author", "latest_control")
