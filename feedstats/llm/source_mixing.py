"""Mixing sources to target weights with a low-discrepancy schedule.

The words of a source, its documents shuffled, are cut into blocks of equally many words. The
mix is a row of slots. Slot i takes the i-th point of the golden-ratio sequence; where the
point falls among the cumulated target shares decides the slot's source. The n-th slot of a
source takes its n-th block, starting over when all blocks are taken. Any stretch of the mix
therefore holds the sources in nearly their target shares.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from feedstats.llm.common import text_or_empty, word_count, written
from feedstats.sources.tables import load

WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
BLOCK_WORDS = 1024
# A source has at least this many blocks, if it has as many words: a slot more or less then
# changes its share by 0.05 % at most.
MIN_BLOCKS = 2048
GOLDEN = 0.6180339887498949
# Running totals are taken within these parts of a source and carried over from part to part,
# so that no task holds a whole source.
PARTS = 1024
CELLS = 4096


def source_targets(sizes: DataFrame, weights: tuple = WEIGHTS, max_repeats: float = MAX_REPEATS) -> DataFrame:
    """One row per source: its size in words and the words the mix should take from it.

    Sources in code point order, null last, get the weights in turn and share the total size
    by them. A target stops at ``max_repeats`` times its source's size; what is over goes to
    the others by weight. ``sizes`` has source and size; empty sources get the target 0.
    """
    by_name = W.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    sources = (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("number", F.row_number().over(by_name))
        .withColumn("weight", F.element_at(cycle, (F.col("number") - 1) % len(weights) + 1))
        .withColumn("most", F.col("source_size") * F.lit(float(max_repeats)))
        .withColumn("full_at", F.col("most") / F.col("weight"))
    )
    # Sources fill up in the order of full_at. The level is the words per unit of weight at
    # which the sources that are not full yet take exactly what the full ones leave.
    filling = W.orderBy("full_at", "number")
    left = F.sum("source_size").over(W.partitionBy()) - F.coalesce(
        F.sum("most").over(filling.rowsBetween(W.unboundedPreceding, -1)), F.lit(0.0)
    )
    sharing = F.sum("weight").over(filling.rowsBetween(0, W.unboundedFollowing))
    levels = sources.withColumn("level", left / sharing)
    first_open = F.min(F.when(F.col("full_at") >= F.col("level"), F.struct("full_at", "number", "level")))
    level = first_open.over(W.partitionBy())["level"]
    return levels.withColumn("target", F.least("most", F.coalesce(level * F.col("weight"), F.col("most")))).select(
        "number", "source", "source_size", "target"
    )


def _running(rows: DataFrame, value: Column, order: list) -> DataFrame:
    """Adds ``before``: the sum of ``value`` over the source's earlier rows, by part and order."""
    rows = rows.withColumn("__value", value)
    totals = rows.groupBy("number", "part").agg(F.sum("__value").alias("__total"))
    earlier = W.partitionBy("number").orderBy("part").rowsBetween(W.unboundedPreceding, -1)
    carried = totals.select(
        "number", "part", F.coalesce(F.sum("__total").over(earlier), F.lit(0)).alias("__carried")
    )
    within = W.partitionBy("number", "part").orderBy(*order).rowsBetween(W.unboundedPreceding, -1)
    return (
        rows.withColumn("__within", F.coalesce(F.sum("__value").over(within), F.lit(0)))
        .join(carried, ["number", "part"])
        .withColumn("before", F.col("__carried") + F.col("__within"))
        .drop("__value", "__within", "__carried")
    )


def _block_plan(targets: DataFrame, block_words: int, min_blocks: int) -> DataFrame:
    """Blocks of each source and its stretch [low, high) of the unit interval of slots."""
    size = F.col("source_size")
    plan = targets.filter("source_size > 0").withColumn(
        "blocks", F.least(size, F.greatest(F.ceil(size / block_words), F.lit(min_blocks)).cast("long"))
    )
    plan = plan.withColumn("slots", F.col("target") * F.col("blocks") / size)
    ordered = W.orderBy("number")
    total = F.sum("slots").over(W.partitionBy())
    high = F.sum("slots").over(ordered.rowsBetween(W.unboundedPreceding, 0)) / total
    plan = plan.withColumn("high", high).withColumn("all_slots", total)
    last = F.lead("number").over(ordered).isNull()
    return plan.withColumn("low", F.coalesce(F.lag("high").over(ordered), F.lit(0.0))).withColumn(
        "high", F.when(last, F.lit(1.0)).otherwise(F.col("high"))
    )


def _golden_point(slot: Column) -> Column:
    """Fraction of slot x golden ratio, from two parts so that large numbers stay exact."""
    high, low = F.floor(slot / 2**20), slot % 2**20
    return (high * F.lit((2**20 * GOLDEN) % 1) + low * F.lit(GOLDEN)) % 1


def schedule(
    sizes: DataFrame,
    targets: DataFrame,
    max_repeats: int = MAX_REPEATS,
    block_words: int = BLOCK_WORDS,
    min_blocks: int = MIN_BLOCKS,
) -> DataFrame:
    """The mix, one row per slot and document part: slot, round, row_id, start, words.

    ``sizes`` has row_id (unique), source and size in words. start and words name the part of
    the document that the slot takes. The same input always gives the same mix.
    """
    plan = written(_block_plan(targets, block_words, min_blocks), "block-plan")
    slots = round(plan.agg(F.max("all_slots")).first()[0] or 0)
    cells = plan.withColumn(
        "cell",
        F.explode(F.sequence(F.floor(F.col("low") * CELLS), F.least(F.floor(F.col("high") * CELLS), F.lit(CELLS - 1)))),
    )
    points = sizes.sparkSession.range(slots).select(F.col("id").alias("slot"), _golden_point(F.col("id")).alias("point"))
    placed = (
        points.withColumn("cell", F.floor(F.col("point") * CELLS))
        .join(cells, "cell")
        .filter("point >= low and point < high")
        .select("slot", "number", "blocks", F.floor(F.col("slot") / max(1, slots // PARTS)).alias("part"))
    )
    turns = (
        _running(placed, F.lit(1), ["slot"])
        .select("slot", "number", F.expr("before div blocks").alias("round"), F.expr("before % blocks").alias("block"))
        .filter(F.col("round") < max_repeats)
    )

    key = F.xxhash64("row_id", F.lit("shuffle"))
    numbered = sizes.filter("size > 0").join(
        plan.select("number", "source", "source_size", "blocks"), sizes["source"].eqNullSafe(plan["source"])
    )
    docs = _running(
        numbered.select("row_id", "size", "number", "source_size", "blocks", key.alias("key")).withColumn(
            "part", F.shiftrightunsigned("key", 54)
        ),
        F.col("size"),
        ["key", "row_id"],
    )

    # Block b begins at the word b * source_size / blocks, rounded down; the products can exceed
    # the range of a long.
    def begin(block: str) -> Column:
        return F.expr(f"cast({block} as decimal(19)) * source_size div blocks")

    def block_at(word: str) -> Column:
        return F.expr(f"(cast({word} + 1 as decimal(19)) * blocks - 1) div source_size")

    parts = docs.withColumn("block", F.explode(F.sequence(block_at("before"), block_at("before + size - 1"))))
    parts = parts.withColumn("from", begin("block")).withColumn("to", begin("block + 1"))
    parts = parts.select(
        "number",
        "block",
        "row_id",
        F.expr("greatest(before, `from`) - before").alias("start"),
        F.expr("least(before + size, `to`) - greatest(before, `from`)").alias("words"),
    )
    return turns.join(parts, ["number", "block"]).select("slot", "round", "row_id", "start", "words")


def mixed_sizes(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, size, source_size, target, taken.

    taken counts the words that the mix takes of the document, repeats included; it is at most
    three times the size. A null text has no words, a null source is a source of its own.
    """
    sizes = written(
        docs.select(
            F.monotonically_increasing_id().alias("row_id"),
            F.col("doc_id"),
            F.col("source"),
            word_count(text_or_empty("text")).alias("size"),
        ),
        "document-sizes",
    )
    targets = written(source_targets(sizes), "source-targets")
    taken = schedule(sizes, targets).groupBy("row_id").agg(F.sum("words").alias("taken"))
    rows = sizes.join(targets, sizes["source"].eqNullSafe(targets["source"])).select(
        "row_id", "doc_id", "size", "source_size", "target"
    )
    return rows.join(taken, "row_id", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken")
    )


def mix_documents(docs: DataFrame) -> DataFrame:
    """The mixed corpus: rows of ``docs`` in the order of the schedule, repeated where it says so.

    A document that the mix takes only in part is cut to those words. Rows that repeat both id
    and text are one document. Column n_chars, if there, follows the text.
    """
    texts = docs.withColumn("__key", F.xxhash64("doc_id", "text"))
    sizes = written(
        texts.groupBy("__key")
        .agg(F.first("source").alias("source"), F.first(word_count(text_or_empty("text"))).alias("size"))
        .withColumnRenamed("__key", "row_id"),
        "document-sizes",
    )
    targets = written(source_targets(sizes), "source-targets")
    turns = (
        schedule(sizes, targets)
        .groupBy("row_id", "round")
        .agg(F.min("slot").alias("__slot"), F.min("start").alias("__start"), F.sum("words").alias("__words"))
        .join(sizes.select("row_id", F.col("size").alias("__size")), "row_id")
        .withColumnRenamed("row_id", "__taken_key")
        .drop("round")
    )
    once = texts.withColumn("__copy", F.expr("row_number() over (partition by __key order by __key)"))
    taken = once.filter("__copy = 1").join(turns, F.col("__key") == F.col("__taken_key"))
    words = F.regexp_extract_all("text", F.lit(r"[^ \t-\r]+[ \t-\r]*"), F.lit(0))
    part = F.array_join(F.slice(words, (F.col("__start") + 1).cast("int"), F.col("__words").cast("int")), "")
    taken = taken.withColumn("text", F.when(F.col("__words") == F.col("__size"), F.col("text")).otherwise(part))
    if "n_chars" in docs.columns:
        taken = taken.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    stretch = F.floor(F.col("__slot") / 4096)
    return taken.repartition(stretch).sortWithinPartitions("__slot").select(*docs.columns)


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document the mix of all sources takes."""
    return mixed_sizes(load(spark, tables_dir, "documents"))
