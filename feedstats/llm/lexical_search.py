"""Ranked search for the best documents of many queries by the words they share.

Each task indexes its documents in shards. A word's postings lie in compressed blocks, each with
the greatest value that a posting in it can add to a score. For every query, the words that cannot
lift a document into the best ones, even all together, are set apart by the greatest value of
their lists. Candidates come from the lists of the other words alone. They are then looked up in
the remaining lists, but only where the greatest value of the block concerned could still make a
difference; other blocks are never decompressed. The best documents found so far carry over from
shard to shard, and those of all tasks are merged in the end.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedstats.llm.common import written
from feedstats.sources.tables import load

TOP = 20
# Queries are searched in groups of so many words, so that a group fits the tasks' memory.
QUERY_WORDS = 1_000_000
SHARD_DOCS = 8192
SHARD_POSTINGS = 2_000_000
BLOCK = 64

# Terms are runs of letters and digits; every character beyond ASCII counts as a letter.
_LETTERS = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()

Batches = Iterator[pa.RecordBatch]


def terms(text: str | None) -> list[bytes]:
    """The text's terms in UTF-8, A-Z lower-cased."""
    return (text or "").encode().translate(_LETTERS).split()


class Postings:
    """One word's documents within a shard, in blocks of BLOCK.

    A block stores the distances between document numbers and the values in the fewest bytes that
    hold them; ``most`` is its greatest value and ``last`` its last document number.
    """

    def __init__(self, docs: np.ndarray, values: np.ndarray) -> None:
        padding = -len(docs) % BLOCK
        docs = np.append(docs, np.full(padding, docs[-1])).reshape(-1, BLOCK)
        values = np.append(values, np.zeros(padding, np.int64)).reshape(-1, BLOCK)
        self.first, self.last, self.most = docs[:, 0], docs[:, -1], values.max(1)
        gaps = np.diff(docs, axis=1, prepend=docs[:, :1])
        self.gaps = gaps.astype(np.min_scalar_type(gaps.max()))
        self.values = values.astype(np.min_scalar_type(values.max()))

    def decompressed(self, blocks: np.ndarray | slice) -> tuple[np.ndarray, np.ndarray]:
        """Document numbers and values of some blocks, in order."""
        docs = np.cumsum(self.gaps[blocks], axis=1, dtype=np.int64) + self.first[blocks, None]
        values = self.values[blocks].astype(np.int64)
        found = values > 0
        return docs[found], values[found]


def _add_best(
    lists: list[tuple[int, Postings]], scores: np.ndarray, least: int, top: int
) -> np.ndarray:
    """Adds up the scores of a shard's documents; returns the numbers of those that can be among the best.

    ``lists`` are (weight, postings); documents below ``least`` are of no use. The scores of the
    returned documents are complete.
    """
    bounds = sorted(((weight * int(postings.most.max()), weight, postings) for weight, postings in lists), key=lambda b: b[0])
    reach = np.cumsum([bound for bound, _, _ in bounds])
    optional = int(np.searchsorted(reach, least))  # the first lists, too weak even together
    for _, weight, postings in bounds[optional:]:
        docs, values = postings.decompressed(slice(None))
        scores[docs] += weight * values
    found = np.flatnonzero(scores)
    for place in range(optional - 1, -1, -1):
        if len(found) > top:
            least = max(least, int(np.partition(scores[found], -top)[-top]))
        found = found[scores[found] + reach[place] >= least]
        _, weight, postings = bounds[place]
        block = np.searchsorted(postings.last, found)
        inside = block < len(postings.last)
        weaker = int(reach[place - 1]) if place else 0
        most = np.where(inside, weight * postings.most[np.minimum(block, len(postings.last) - 1)], 0)
        hopeful = scores[found] + most + weaker >= least
        found, block, inside = found[hopeful], block[hopeful], inside[hopeful]
        if inside.any():
            docs, values = postings.decompressed(np.unique(block[inside]))
            wanted = np.isin(docs, found, assume_unique=True)
            scores[docs[wanted]] += weight * values[wanted]
    return found


def _search(vocabulary: dict[bytes, int], weights: np.ndarray, queries: list, documents: int, words: int, top: int) -> Callable[[Batches], Batches]:
    """item, doc_id, score of the best documents of a task for every query."""

    def values_of(counts: np.ndarray, size: int) -> np.ndarray:
        length = 75 + 25 * size * documents // words
        return 1_000_000_000 * counts // (1000 * counts + 12 * length)

    def search(batches: Batches) -> Batches:
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in queries]  # scores, ids
        ids: list[int] = []
        found: list[tuple[np.ndarray, np.ndarray]] = []  # term numbers and values, by document

        def search_shard() -> None:
            sizes = np.array([len(numbers) for numbers, _ in found])
            numbers = np.concatenate([numbers for numbers, _ in found])
            values = np.concatenate([values for _, values in found])
            order = np.argsort(numbers, kind="stable")
            docs, values = np.repeat(np.arange(len(found)), sizes)[order], values[order]
            present, begins = np.unique(numbers[order], return_index=True)
            ends = np.append(begins[1:], len(order))
            index = {int(t): Postings(docs[b:e], values[b:e]) for t, b, e in zip(present, begins, ends)}
            names = np.array(ids)
            for place, (_, query) in enumerate(queries):
                lists = [(int(weights[t]) * times, index[t]) for t, times in query if t in index and weights[t]]
                if not lists:
                    continue
                old_scores, old_ids = best[place]
                least = int(old_scores[-1]) if len(old_scores) == top else 1
                scores = np.zeros(len(names), np.int64)
                good = _add_best(lists, scores, least, top)
                all_scores = np.append(old_scores, scores[good])
                all_ids = np.append(old_ids, names[good])
                first = np.lexsort((all_ids, -all_scores))[:top]
                best[place] = all_scores[first], all_ids[first]

        postings = 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                split = terms(text.as_py())
                known = np.array([n for n in map(vocabulary.get, split) if n is not None], np.int64)
                if doc_id is None or not len(known):
                    continue
                numbers, counts = np.unique(known, return_counts=True)
                ids.append(doc_id)
                found.append((numbers, values_of(counts, len(split))))
                postings += len(numbers)
                if len(ids) == SHARD_DOCS or postings > SHARD_POSTINGS:
                    search_shard()
                    ids, found, postings = [], [], 0
        if ids:
            search_shard()
        items = np.repeat([place for place, _ in queries], [len(scores) for scores, _ in best])
        columns = [np.concatenate([b[i] for b in best]) if best else np.zeros(0, np.int64) for i in (1, 0)]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (items, *columns)], ["item", "doc_id", "score"])

    return search


def _count(vocabulary: dict[bytes, int]) -> Callable[[Batches], Batches]:
    """number, count: the documents that hold each term, those that hold any (-1) and all terms (-2)."""

    def count(batches: Batches) -> Batches:
        holding: Counter = Counter({-1: 0, -2: 0})
        for batch in batches:
            for text in batch.column(0):
                split = terms(text.as_py())
                holding[-1] += bool(split)
                holding[-2] += len(split)
                holding.update({n for n in map(vocabulary.get, split) if n is not None})
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(c), pa.int64()) for c in (holding.keys(), holding.values())], ["number", "count"]
        )

    return count


def _best_documents(texts: DataFrame, items: list, top: int) -> DataFrame:
    """item, doc_id, score of the best documents for each of some items (number, text)."""
    counts = [(number, Counter(terms(text))) for number, text in items]
    vocabulary = {term: i for i, term in enumerate(sorted(set().union(*(c for _, c in counts))))}
    queries = [(number, [(vocabulary[t], times) for t, times in c.items()]) for number, c in counts]
    holding = dict(
        texts.select("text").mapInArrow(_count(vocabulary), "number long, count long").groupBy("number").agg(F.sum("count")).collect()
    )
    documents, words = holding.get(-1, 0), holding.get(-2, 0)
    weights = np.array(
        [math.floor(1000 * math.log((2 * documents + 2) / (2 * holding.get(i, 0) + 1))) for i in range(len(vocabulary))], np.int64
    )
    return texts.mapInArrow(_search(vocabulary, weights, queries, documents, words, top), "item long, doc_id long, score long")


def search_documents(
    docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    item_col: str = "item_id", item_text_col: str = "text", top: int = TOP, query_words: int = QUERY_WORDS,
) -> DataFrame:
    """item_id, rank, doc_id, score: the ``top`` documents of each item with a score above 0.

    Rare words and those that are frequent for the document's length count most; a word counts as
    often as the item repeats it. Equal scores are ordered by id. Null texts have no terms. Rows
    without id count in the statistics only. Of several items with one id, the one whose text comes
    first counts.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    asked = items.groupBy(F.col(item_col).alias("item_id")).agg(F.min(item_text_col).alias("text")).filter("text is not null")
    asked = written(asked.withColumn("item", F.monotonically_increasing_id()), "items")
    size = asked.agg(F.sum(F.regexp_count("text", F.lit(r"\S+")))).first()[0] or 0
    groups = size // query_words + 1
    found = None
    for group in range(groups):
        of_group = asked.filter(F.pmod(F.xxhash64("item"), F.lit(groups)) == group).select("item", "text").collect()
        best = _best_documents(texts, of_group, top)
        found = best if found is None else found.union(best)
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
    return ranked.join(asked.select("item", "item_id"), "item").select("item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents closest to each benchmark item."""
    return search_documents(load(spark, tables_dir, "documents"), load(spark, tables_dir, "benchmark"))
