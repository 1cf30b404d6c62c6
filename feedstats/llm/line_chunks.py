"""Repeated passages, found as content-defined chunks of lines.

Two neighbouring lines belong to one chunk as long as neither ever stands without the other, so a
chunk begins and ends in the same places wherever its lines occur, whatever stands around them.
Long stretches are also cut where a rolling hash over the lines' hashes says so. A chunk goes if it is
part of a passage that occurred before and its text is, character by character, that of an earlier
chunk. The first occurrence of a passage always stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedstats.functions.text import let
from feedstats.llm.common import text_or_empty, word_count, written
from feedstats.sources.tables import load

# A line of more words is a passage by itself; shorter ones need a neighbour that repeats with them.
LONG_LINE_WORDS = 50
# One of so many pairs of neighbouring lines is a boundary by its hash.
CHUNK_LINES = 16


def _lines(text: Column) -> Column:
    """The lines of a text, each with the blank lines after it; joined by line feeds they give it again."""
    return F.split(text, r"\n(?=[ \t\x0B-\r]*+[^ \t-\r])", -1)


def _first_line(line: Column) -> Column:
    return F.substring_index(line, "\n", 1)


def _hash(seed: int, *lines: Column) -> Column:
    return F.xxhash64(F.lit(seed), F.lit(len(lines)), *lines)


def _runs(text: Column, long_line_words: int) -> Column:
    """Every line and every pair of neighbouring lines: start, lines, passage (long enough to be one
    by itself) and a 128-bit hash (first, second). Blank lines count between two lines, not after them."""

    def of_lines(lines: Column) -> Column:
        def run(start: Column, passage: Column, *parts: Column) -> Column:
            return F.struct(
                start.alias("start"), F.lit(len(parts)).alias("lines"), passage.alias("passage"),
                _hash(1, *parts).alias("first"), _hash(2, *parts).alias("second"),
            )

        def starting(line: Column, i: Column) -> Column:
            long = (F.length(line) > 2 * long_line_words) & (word_count(line) > long_line_words)
            pair = run(i, F.lit(True), line, _first_line(F.get(lines, i + 1)))
            worded = line.rlike(r"[^ \t-\r]")
            return F.array(F.when(worded, run(i, long, _first_line(line))), F.when(worded & (i + 1 < F.size(lines)), pair))

        return F.array_compact(F.flatten(F.transform(lines, starting)))

    return let(_lines(text), of_lines)


def _chunks(marks: Column) -> Column:
    """start, end and later of the chunks that belong to a repeated passage.

    ``marks`` are a document's repeated runs. In order, a repeated pair stands between its two lines.
    """

    def of_marks(marks: Column) -> Column:
        def line(own: Column, i: Column) -> Column:
            before, after = F.get(marks, i - 1), F.get(marks, i + 1)
            paired_before = F.coalesce((before["lines"] == 2) & (before["start"] == own["start"] - 1), F.lit(False))
            paired_after = F.coalesce((after["lines"] == 2) & (after["start"] == own["start"]), F.lit(False))

            def joined(pair: Column, other: Column) -> Column:
                return ~pair["edge"] & (pair["times"] == own["times"]) & (pair["times"] == other["times"])

            chunk = F.struct(
                own["start"].alias("start"),
                (own["later"] | (paired_before & before["later"]) | (paired_after & after["later"])).alias("later"),
                (~(paired_before & joined(before, F.get(marks, i - 2)))).alias("begins"),
                (~(paired_after & joined(after, F.get(marks, i + 2)))).alias("ends"),
            )
            return F.when((own["lines"] == 1) & (own["passage"] | paired_before | paired_after), chunk)

        def from_begin_to_end(lines: Column) -> Column:
            return F.zip_with(
                F.filter(lines, lambda c: c["begins"]),
                F.filter(lines, lambda c: c["ends"]),
                lambda a, b: F.struct(a["start"].alias("start"), b["start"].alias("end"), a["later"].alias("later")),
            )

        return let(F.array_compact(F.transform(marks, line)), from_begin_to_end)

    return let(F.array_sort(marks), of_marks)


def remove_repeated_chunks(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    long_line_words: int = LONG_LINE_WORDS,
    chunk_lines: int = CHUNK_LINES,
) -> DataFrame:
    """One row per document: doc_id, text without repeated passages, removed_chunks, removed_chars.

    A passage has two lines with words or more, or a line of more than ``long_line_words`` words. Its
    first occurrence is the one in the document with the smallest id, and there the first.
    removed_chunks counts the places where neighbouring lines went. Null texts are empty. Rows that
    repeat both id and text are treated alike.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), text_or_empty(text_col).alias("text")).withColumn(
        "key", F.xxhash64("text")
    )
    runs = rows.select("doc_id", "key", F.explode(_runs(F.col("text"), long_line_words)).alias("run")).select(
        "doc_id", "key", "run.*"
    )
    place = F.struct("doc_id", "key", "start")
    repeated = written(
        runs.groupBy("first", "second")
        .agg(F.min(place).alias("earliest"), F.max(place).alias("latest"), F.count(F.lit(1)).alias("times"))
        .filter("earliest != latest")
        .select("first", "second", "earliest", "times"),
        "repeated-runs",
    )
    later = F.col("passage") & ~place.eqNullSafe(F.col("earliest"))
    mark = F.struct(
        "start", "lines", "passage", "times", later.alias("later"), (F.pmod("first", F.lit(chunk_lines)) == 0).alias("edge")
    )
    marks = (
        runs.join(repeated, ["first", "second"])
        .groupBy(F.col("doc_id").alias("of_id"), F.col("key").alias("of_key"))
        .agg(F.collect_set(mark).alias("marks"))
        .filter(F.exists("marks", lambda m: m["passage"]))
    )

    def of_document(other: DataFrame) -> Column:
        return rows["doc_id"].eqNullSafe(other["of_id"]) & (rows["key"] == other["of_key"])

    def content(lines: Column, chunk: Column) -> Column:
        inner = F.slice(lines, chunk["start"] + 1, chunk["end"] - chunk["start"])
        return F.array_join(F.concat(inner, F.array(_first_line(F.get(lines, chunk["end"])))), "\n")

    with_content = let(
        _lines(F.col("text")),
        lambda lines: F.transform(_chunks(F.col("marks")), lambda c: c.withField("content", content(lines, c))),
    )
    chunks = written(
        rows.join(marks, of_document(marks)).select("doc_id", "key", F.explode(with_content).alias("chunk")).select(
            "doc_id", "key", "chunk.*"
        ),
        "chunks",
    )
    # Grouping and joining by content compares the texts themselves.
    known = written(
        chunks.groupBy("content").agg(F.min(place).alias("earliest"), F.max("later").alias("asked")).filter("asked").drop("asked"),
        "known-chunks",
    )
    removed = (
        chunks.filter("later")
        .join(known, "content")
        .filter(~place.eqNullSafe(F.col("earliest")))
        .groupBy(F.col("doc_id").alias("of_id"), F.col("key").alias("of_key"))
        .agg(F.array_distinct(F.flatten(F.collect_set(F.sequence("start", "end")))).alias("gone"))
    )
    marked = rows.withColumnRenamed("text", "whole").join(removed, of_document(removed), "left")

    def without_gone(lines: Column) -> Column:
        kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "gone")
        return F.array_join(F.transform(kept, lambda i: F.get(lines, i)), "\n")

    text = F.when(F.col("gone").isNull(), F.col("whole")).otherwise(let(_lines(F.col("whole")), without_gone))
    places = F.size(F.array_except("gone", F.transform("gone", lambda i: i + 1)))
    return marked.select(
        "doc_id",
        text.alias("text"),
        F.when(F.col("gone").isNull(), 0).otherwise(places).cast("long").alias("removed_chunks"),
        F.length("whole").alias("chars"),
    ).select("doc_id", "text", "removed_chunks", (F.col("chars") - F.length("text")).cast("long").alias("removed_chars"))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages that an earlier one has."""
    return remove_repeated_chunks(load(spark, tables_dir, "documents"))
