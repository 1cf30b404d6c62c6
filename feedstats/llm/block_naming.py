"""Exact duplicates by naming text blocks with integers.

A text is cut into blocks of a fixed number of characters. The distinct blocks of the whole
corpus are sorted and numbered; then the distinct pairs of adjacent numbers are numbered in
turn, until one number is left for each text. Numbers are given and looked up by content, so two
texts of equally many blocks have the same last number exactly when they are identical.

A text with a block that no other text has at that place is like no other. Hashes show most of
these, and only the blocks of the remaining texts are moved and numbered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedstats.llm.common import give_back, marked_rows, numbered_rows, single_spaced, written, written_to
from feedstats.session import new_output_dir
from feedstats.sources.tables import load

BLOCK_CHARS = 512
NO_BLOCK = -1


def _hash(block: Column) -> Column:
    return F.xxhash64(block)


def _numbered(contents: DataFrame, columns: list[str]) -> DataFrame:
    """The distinct rows, sorted, with an integer name each."""
    return contents.distinct().sortWithinPartitions(*columns).withColumn("name", F.monotonically_increasing_id())


def _cut(block_chars: int) -> Column:
    return F.when(F.length("text") <= block_chars, F.array("text")).otherwise(
        F.regexp_extract_all("text", F.lit(f"(?s).{{1,{block_chars}}}"), F.lit(0))
    )


def _rows_with_a_lone_block(texts: DataFrame, block_chars: int) -> DataFrame:
    """row of the texts with a block whose hash no text of as many blocks has at the same place."""
    hashes = texts.select("row", F.transform(_cut(block_chars), _hash).alias("hashes"))
    placed = hashes.select("row", F.size("hashes").alias("blocks"), F.posexplode("hashes").alias("position", "hash"))
    groups = placed.groupBy("blocks", "position", "hash").agg(F.count(F.lit(1)).alias("texts"), F.min("row").alias("row"))
    return groups.filter("texts = 1").select("row")


def _named_blocks(texts: DataFrame, block_chars: int) -> DataFrame:
    """row, blocks, position, name for every block of ``texts`` (row, id, digest, text); the first
    block of a text also carries its id and digest."""
    cut = texts.select("row", F.struct("id", "digest").alias("of"), _cut(block_chars).alias("cut"))
    placed = cut.select("row", "of", F.size("cut").alias("blocks"), F.posexplode("cut").alias("position", "block"))
    blocks_path, names_path = (new_output_dir(texts.sparkSession, name) for name in ("blocks", "block-names"))
    blocks = written_to(placed.withColumn("of", F.when(F.col("position") == 0, F.col("of"))), blocks_path)
    names = written_to(_numbered(blocks.select("block"), ["block"]), names_path)
    named = written(blocks.join(names, "block").select("row", "of", "blocks", "position", "name"), "named-blocks")
    give_back(blocks, blocks_path)
    give_back(names, names_path)
    return named


def _named_pairs(parts: DataFrame) -> DataFrame:
    """One naming step: every two adjacent parts of a text become one."""
    at = F.col("position")
    pairs = written(
        parts.groupBy("row", "blocks", F.floor(at / 2).alias("position")).agg(
            F.max(F.when(at % 2 == 0, F.col("name"))).alias("left"),
            F.coalesce(F.max(F.when(at % 2 == 1, F.col("name"))), F.lit(NO_BLOCK)).alias("right"),
        ),
        "pairs",
    )
    names = written(_numbered(pairs.select("left", "right"), ["left", "right"]), "pair-names")
    return written(pairs.join(names, ["left", "right"]).drop("left", "right"), "named-pairs")


def _grouped(texts: DataFrame, block_chars: int) -> DataFrame:
    """row, id, digest, first (id and row of the one that stays) and group_size of ``texts``."""
    blocks = _named_blocks(texts, block_chars)
    most = blocks.agg(F.max("blocks")).first()[0] or 1
    named, parts, width = blocks.filter("blocks = 1").select("row", "blocks", "name"), blocks, 1
    while width < most:
        # Texts that are down to one name wait; only the longer ones go on.
        parts, width = _named_pairs(parts.filter(F.col("blocks") > width)), 2 * width
        named = named.unionByName(parts.filter(F.col("blocks") <= width).select("row", "blocks", "name"))
    heads = blocks.filter("position = 0").select("row", "of.*")
    named = written(heads.join(named, "row"), "named-texts")
    place = F.struct(F.col("id").isNull().alias("unnamed"), "id", "row")
    groups = written(
        named.groupBy("blocks", "name").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("group_size")),
        "groups",
    )
    return named.join(groups, ["blocks", "name"]).drop("blocks", "name")


def _texts(numbered: DataFrame, id_col: str, text_col: str, block_chars: int) -> DataFrame:
    """row, id, text and alone, whether a block shows that no other text is equal."""
    texts = numbered.select(
        "row",
        F.col("whole")[id_col].alias("id"),
        single_spaced(F.coalesce(F.col("whole")[text_col], F.lit(""))).alias("text"),
    )
    return marked_rows(texts, _rows_with_a_lone_block(texts, block_chars), "alone")


def group_equal_texts(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    block_chars: int = BLOCK_CHARS,
    from_files: bool = False,
) -> DataFrame:
    """One row per input row: doc_id, keep_id, group_size, kept, text_sha256.

    Texts count as equal when they are identical after replacing each run of white space by
    one space; a null text is empty. keep_id is the smallest id of the group. Of rows that
    repeat both id and text, one is kept. Null ids are kept only where a group has no other.
    The digest is only reported, never compared. For ``from_files`` see numbered_rows.
    """
    texts = _texts(numbered_rows(docs, from_files), id_col, text_col, block_chars)
    texts = texts.withColumn("digest", F.sha2("text", 256))
    grouped = _grouped(texts.filter("not alone"), block_chars).select(
        F.col("id").alias("doc_id"), F.col("first.id").alias("keep_id"), "group_size",
        (F.col("first.row") == F.col("row")).alias("kept"), F.col("digest").alias("text_sha256"),
    )
    alone = texts.filter("alone").select(
        F.col("id").alias("doc_id"), F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"), F.col("digest").alias("text_sha256"),
    )
    return grouped.union(alone)


def drop_equal_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", from_files: bool = False) -> DataFrame:
    """The rows of ``docs``, all columns, without those whose text another kept row has.

    For ``from_files`` see numbered_rows.
    """
    numbered = numbered_rows(docs, from_files)
    texts = _texts(numbered, id_col, text_col, BLOCK_CHARS).withColumn("digest", F.lit(None).cast("string"))
    copies = _grouped(texts.filter("not alone"), BLOCK_CHARS).filter("first.row != row").select("row")
    return marked_rows(numbered, copies, "copy").filter("not copy").select("whole.*")


def equal_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the id that stays for its text."""
    return group_equal_texts(load(spark, tables_dir, "documents"), from_files=True)
