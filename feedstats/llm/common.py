"""Text expressions and written intermediate tables shared by the corpus operators."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from feedstats.session import new_output_dir

# White space is the ASCII set: space, tab, line feed, vertical tab, form feed, carriage return.
WORD = r"[^ \t-\r]+"


def text_or_empty(column: str) -> Column:
    return F.coalesce(F.col(column), F.lit(""))


def single_spaced(text: Column) -> Column:
    """The text with every run of white space replaced by one space.

    Lone spaces are left out of the pattern, so that ordinary prose needs few replacements.
    """
    return F.regexp_replace(text, r"[\t-\r][ \t-\r]*| [ \t-\r]+", " ")


def word_count(text: Column) -> Column:
    return F.regexp_count(text, F.lit(WORD)).cast("long")


# Has Spark delete a query's shuffle files when it ends, instead of some time after.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Texts go to Python in batches, of which each task holds several copies: in Spark, on the way and in Python.
BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder of the shared storage and return it read back.

    The result has no lineage, so a lost executor never changes values that were already used, and
    the shuffle files of the steps before are deleted at once. The session keeps that setting, so that
    the query that uses the result leaves none behind either.
    """
    return written_to(df, new_output_dir(df.sparkSession, name))


def written_to(df: DataFrame, path: str) -> DataFrame:
    """As ``written``, for a folder whose space is given back later (see ``give_back``)."""
    spark = df.sparkSession
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    spark.conf.set(BATCH_BYTES, 2 << 20)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def give_back(table: DataFrame, path: str) -> None:
    """Leave an empty table where ``written_to`` put a large one in this run that nothing reads any more."""
    table.sparkSession.createDataFrame([], table.schema).write.mode("overwrite").parquet(path)


def numbered_rows(docs: DataFrame, from_files: bool = False) -> DataFrame:
    """row, a number of its own for each row of ``docs``, and whole, the row.

    The numbers stay the same however often the result is read. So the rows are written, unless
    ``from_files`` says that each is one of a Parquet file, neither joined nor repeated since: then its
    file and its place there give the number, and nothing is copied.
    """
    whole = F.struct(*(docs[f"`{c}`"] for c in docs.columns)).alias("whole")
    if from_files:
        try:
            place = docs.metadataColumn("_metadata")
            rows = docs.select(place["file_path"].alias("file"), place["row_index"].alias("place"), whole)
        except AnalysisException:  # not read from files
            from_files = False
    if not from_files:
        return written(docs.select(F.monotonically_increasing_id().alias("row"), whole), "numbered-rows")
    # One row per file.
    files = rows.select("file").distinct().withColumn("number", F.row_number().over(W.orderBy("file")))
    row = F.shiftleft(F.col("number").cast("long"), 36) + F.col("place")
    return rows.join(written(files, "files"), "file").select(row.alias("row"), "whole")


# Row numbers that share a bitmap, and bitmaps (of 4 KB) that every executor gets; more are joined by shuffling.
BITMAP_ROWS = 1 << 15
SHARED_BITMAPS = 1 << 15


def marked_rows(numbered: DataFrame, rows: DataFrame, mark: str) -> DataFrame:
    """``numbered`` with a column ``mark``: whether its row number is in ``rows``.

    The numbers become one bit per row, so that the rows themselves, with their texts, stay where they are.
    """
    place = F.col("row").bitwiseAND(F.lit(BITMAP_ROWS - 1))
    bucket = F.shiftright("row", 15)
    bitmaps = written(rows.groupBy(bucket.alias("__bucket")).agg(F.bitmap_construct_agg(place).alias("__bits")), "row-bitmaps")
    if bitmaps.count() <= SHARED_BITMAPS:
        bitmaps = F.broadcast(bitmaps)
    byte = F.conv(F.hex(F.substring("__bits", (F.shiftright(place, 3) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    found = F.getbit(byte, place.bitwiseAND(F.lit(7)).cast("int")) == 1
    joined = numbered.join(bitmaps, bucket == F.col("__bucket"), "left")
    return joined.withColumn(mark, F.coalesce(found, F.lit(False))).drop("__bucket", "__bits")
