"""Near-duplicate documents by an exact similarity join on word shingles.

A document's set are the hashes of its distinct four-word shingles. Two sets of similar size
that reach the similarity can differ in a limited number of elements only. The range of hash
values is therefore divided into so many segments that two such sets must agree in one of them
(the pigeonhole principle), and documents that agree in a segment are compared: first by small
sketches, from which the least possible number of differences follows, then exactly.

Documents are joined by size band, since the number of segments depends on the size. A segment
can count twice when it is also posted with each one of its elements left out: then it covers
one difference. How many segments of a band do so is decided by cost. Empty segments would bring
together documents that have nothing in common, so a band has some segments to spare, and a
document posts its empty ones only if it has more of them than that.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W
from xxhash import xxh3_64_digest

from feedstats.llm.common import give_back, marked_rows, numbered_rows, written, written_to
from feedstats.llm.components import connected_components
from feedstats.session import new_output_dir
from feedstats.sources.tables import load

WORDS = 4
PERCENT = 85
BAND_RATIO = 1.3
# What a segment with one element or none costs in comparisons, in posted rows.
WEAK_SEGMENT = 2
# Rounds in which groups of near copies are drawn together, and documents per round that each
# one is compared with.
ROUNDS = 2
LEADERS = 3
# Near copies share most of their keys. They meet again under a key only if none of so many keys before it
# has brought them together.
EARLIER_KEYS = 8

# Parts of the keys that are searched for shared ones one after the other.
KEY_PARTS = 4

ODD = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def shingles(text: str | None, words: int = WORDS) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's shingles; A-Z count as a-z.

    A text of fewer words is one shingle, one without words has none. Bytes are lower-cased and
    split by the ASCII rules only.
    """
    split = (text or "").encode().lower().split()
    hashed = np.frombuffer(b"".join(map(xxh3_64_digest, split)), np.uint64)
    size = min(words, len(hashed))
    if not size:
        return hashed
    joined = hashed[size - 1:].copy()
    for i in range(size - 1):
        joined += hashed[i:len(hashed) - size + 1 + i] * (ODD ** np.uint64(size - 1 - i))
    found = np.sort(_mixed(joined + np.uint64(size)))
    return found[np.append(True, found[1:] != found[:-1])]


@lru_cache(None)
def band(number: int, percent: int) -> tuple[int, int, int, int, int]:
    """Smallest and largest size of a band, its segments, how many of them are also posted with
    one element left out, and the differences it can spare."""
    low = 1 if number == 0 else band(number - 1, percent)[1] + 1
    high = max(low, int(low * BAND_RATIO))
    # The larger document of a pair may be of a higher band.
    differences = (high + high * 100 // percent) * (100 - percent) // (100 + percent)
    best = None
    for segments in range(differences // 2 + 1, differences * 2 + 8):
        filled = low / segments
        empty = segments * np.exp(-filled)
        spare = int(np.ceil(empty + 3 * np.sqrt(empty))) if differences else 0
        shortened = max(0, differences + 1 + spare - segments)
        if shortened <= segments:
            weak = segments * np.exp(-filled) * (1 + filled)
            cost = segments + shortened * high / segments + WEAK_SEGMENT * weak
            if best is None or cost < best[0]:
                best = cost, segments, shortened, segments + shortened - differences - 1
    return low, high, *best[1:]


@lru_cache(1 << 16)
def bands_of(size: int, percent: int) -> list[int]:
    """The bands in which a document of this size can meet a partner that is not larger."""
    least, number, found = -(-size * percent // 100), 0, []
    while band(number, percent)[0] <= size:
        if band(number, percent)[1] >= least:
            found.append(number)
        number += 1
    return found


@lru_cache(None)
def _segments(number: int, percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where the segments of a band begin, a tag for each, and whether it counts twice."""
    _, _, segments, shortened, _ = band(number, percent)
    order = np.arange(segments, dtype=np.uint64)
    begins = order * np.uint64((1 << 64) // segments if segments > 1 else 0)
    return begins, _mixed((order + np.uint64(1)) * ODD + np.uint64(number)), order < shortened


def segment_keys(elements: np.ndarray, percent: int = PERCENT) -> np.ndarray:
    """The keys that a set is posted under. Sets with the similarity have one in common."""
    hashed = _mixed(elements * ODD)
    sums = np.append(np.uint64(0), np.cumsum(hashed))
    keys = []
    for number in bands_of(len(elements), percent):
        begins, tags, twice = _segments(number, percent)
        _, _, _, shortened, spare = band(number, percent)
        ends = np.append(np.searchsorted(elements, begins), len(elements))
        sizes, whole = np.diff(ends), np.diff(sums[ends]) + tags
        # A segment can match by an empty key if it is empty, or one element away from it.
        posts_empty = np.count_nonzero(sizes == 0) + np.count_nonzero(twice & (sizes == 0)) + 2 * np.count_nonzero(
            twice & (sizes == 1)
        ) > spare
        keys.append(whole if posts_empty else whole[sizes > 0])
        if shortened:
            inside = np.repeat(np.arange(shortened), sizes[:shortened])
            without = whole[inside] - hashed[: ends[shortened]]
            keys.append(without if posts_empty else without[sizes[inside] > 1])
    return _mixed(np.concatenate(keys)) if keys else np.zeros(0, np.uint64)


SKETCH = 16  # words of 64 bits


def sketch(elements: np.ndarray) -> np.ndarray:
    """For each of 1024 parts of the hash range, whether it holds an odd number of elements.

    An element that only one of two sets has changes one bit, so sets differ in at least as many
    elements as their sketches differ in bits.
    """
    parts = np.bincount((elements >> np.uint64(54)).astype(np.int64), minlength=64 * SKETCH)
    return np.packbits(parts.astype(np.uint8) & 1).view(np.int64)


Batches = Iterator[pa.RecordBatch]
# Keys that are handed to Spark at a time.
POSTED_KEYS = 100_000


def _longs(array: np.ndarray) -> pa.Array:
    return pa.array(array.view(np.int64))


def _describe(words: int) -> Callable[[Batches], Batches]:
    """doc_id, number of shingles, a 128-bit digest of the set and its sketch."""

    def describe(batches: Batches) -> Batches:
        for batch in batches:
            sizes, digests, sketches = [], [], []
            for text in batch.column(1):
                elements = shingles(text.as_py(), words)
                sizes.append(len(elements))
                digests.append(hashlib.blake2b(elements.tobytes(), digest_size=16).digest())
                sketches.append(sketch(elements))
            columns = [pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(sketches, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", "n_shingles", "digest", "sketch"])

    return describe


def _post(words: int, percent: int) -> Callable[[Batches], Batches]:
    """doc_id and key for every key of a document's set."""

    def post(batches: Batches) -> Batches:
        seen = set()  # of equal sets, one in each task is enough
        ids: list[np.ndarray] = []
        keys: list[np.ndarray] = []

        def posted() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(np.concatenate(ids)), _longs(np.concatenate(keys))], ["doc_id", "key"])

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                elements = shingles(text.as_py(), words)
                digest = hashlib.blake2b(elements.tobytes(), digest_size=16).digest()
                if doc_id is None or not len(elements) or digest in seen:
                    continue
                seen.add(digest)
                keys.append(segment_keys(elements, percent))
                ids.append(np.full(len(keys[-1]), doc_id, np.int64))
                if sum(map(len, keys)) > POSTED_KEYS:
                    yield posted()
                    ids, keys = [], []
        if keys:
            yield posted()

    return post


def _sets(words: int) -> Callable[[Batches], Batches]:
    def sets(batches: Batches) -> Batches:
        for batch in batches:
            elements = pa.array([shingles(text.as_py(), words).tobytes() for text in batch.column(1)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), elements], ["node", "elements"])

    return sets


def _compare(batches: Batches) -> Batches:
    """a, b and the Jaccard similarity of their sets, as common and total elements."""
    for batch in batches:
        common, total = [], []
        for x, y in zip(batch.column(2), batch.column(3)):
            x, y = (np.frombuffer(side.as_py(), np.uint64) for side in (x, y))
            common.append(len(np.intersect1d(x, y, assume_unique=True)))
            total.append(len(x) + len(y) - common[-1])
        counts = [pa.array(c, pa.int64()) for c in (common, total)]
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *counts], ["a", "b", "common", "total"])


def _within_reach(a: str, b: str, percent: int) -> Column:
    """Whether the sketches of two nodes leave it possible that they reach the similarity."""
    bits = [F.bit_count(F.col(f"{a}.word{i}").bitwiseXOR(F.col(f"{b}.word{i}"))) for i in range(SKETCH)]
    most = F.expr(f"({a}.size + {b}.size) * {100 - percent} div {100 + percent}")
    return reduce(Column.__add__, bits) <= most


def _links(pairs: DataFrame, sketches: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of nodes that reach the similarity, written."""
    near = pairs.join(sketches.alias("x"), F.col("a") == F.col("x.node")).join(
        sketches.alias("y"), F.col("b") == F.col("y.node")
    )
    near = near.filter(_within_reach("x", "y", percent)).select("a", "b")
    first, second = (sets.select(F.col("node").alias(n), F.col("elements").alias(f"of_{n}")) for n in "ab")
    rows = near.join(first, "a").join(second, "b").select("a", "b", "of_a", "of_b")
    compared = rows.mapInArrow(_compare, "a long, b long, common long, total long")
    return written(compared.filter(F.col("common") * 100 >= F.col("total") * percent).select("a", "b"), "similar")


def _labelled(rows: DataFrame, labels: DataFrame, node: str, label: str) -> DataFrame:
    """Adds the component of a node; nodes without links are their own."""
    labels = labels.select(F.col("node").alias("__node"), F.col("component").alias("__component"))
    joined = rows.join(labels, F.col(node) == F.col("__node"), "left")
    return joined.withColumn(label, F.coalesce("__component", node)).drop("__node", "__component")


def _drawn_together(posted: DataFrame, labels: DataFrame, seed: int) -> DataFrame:
    """Pairs worth comparing: under each key that joins several components, a few nodes lead, the
    same ones under many keys; every node meets the leaders it shares most keys with."""
    rows = _labelled(posted, labels, "node", "component")
    leader = F.struct("node", "component")
    ranks = [F.xxhash64("node", F.lit(seed * LEADERS + i)) for i in range(LEADERS)]
    leading = (
        rows.groupBy("key")
        .agg(
            F.min("component").alias("low"),
            F.max("component").alias("high"),
            F.array_distinct(F.array(*[F.min_by(leader, rank) for rank in ranks])).alias("leaders"),
        )
        .filter("low != high")
        .select("key", F.explode("leaders").alias("leader"))
    )
    meeting = rows.join(leading, "key").filter("component != leader.component")
    shared = meeting.groupBy("node", F.col("leader.node").alias("leader")).agg(F.sum("keys").alias("count"))
    most = W.partitionBy("node").orderBy(F.desc("count"), "leader")
    best = shared.withColumn("place", F.row_number().over(most)).filter(F.col("place") <= LEADERS)
    return best.select(F.least("node", "leader").alias("a"), F.greatest("node", "leader").alias("b")).distinct()


def _meetings(rows: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of nodes of different components that share a key and may be similar.

    ``rows`` has each node once under a key, with the keys before it (``earlier``). A pair is left out where
    it also shares one of those, so it stays under the first key that it shares, and under few others. Sketches
    are compared within the join too, which therefore returns few pairs beside the similar ones.
    """
    apart = (F.col("x.key") == F.col("y.key")) & (F.col("x.component") < F.col("y.component"))
    met = F.arrays_overlap("x.earlier", "y.earlier")
    pairs = rows.alias("x").join(rows.alias("y"), apart & _within_reach("x", "y", percent) & ~met)
    return pairs.select(F.col("x.node").alias("a"), F.col("y.node").alias("b"))


def _remaining_links(posted: DataFrame, labels: DataFrame, sketches: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The links between nodes of different components that share a key."""
    rows = _labelled(posted, labels, "node", "component")
    several = rows.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    path = new_output_dir(posted.sparkSession, "open-keys")
    rows = rows.join(several.filter("low != high").select("key"), "key", "left_semi")
    before = W.partitionBy("node").orderBy("key").rowsBetween(-EARLIER_KEYS, -1)
    rows = written_to(rows.withColumn("earlier", F.collect_list("key").over(before)).join(sketches, "node"), path)
    links = _links(_meetings(rows, percent).distinct(), sketches, sets, percent)
    give_back(rows, path)
    return links


def _shared_keys(keys: DataFrame, reduced: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """The rows (key, doc_id) of the keys under which several documents are posted.

    Most keys have one document only. They are sorted out one part of the keys after the other, so
    that only a part is on its way between the tasks at a time. The keys that stay are written before
    their rows are looked up, so that Spark can split the rows of a very common one. What ``reduced``
    makes of the rows of a part is kept in their place.
    """
    found = []
    for part in range(KEY_PARTS):
        of_part = keys.filter(F.pmod("key", F.lit(KEY_PARTS)) == part)
        ends = of_part.groupBy("key").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
        several = written(ends.filter("low != high").select("key"), "shared-keys")
        path = new_output_dir(keys.sparkSession, "shared-rows")
        rows = written_to(of_part.join(several, "key", "left_semi").select("key", "doc_id"), path)
        found.append(reduced(rows) if reduced else rows)
        if reduced:
            give_back(rows, path)
    return reduce(DataFrame.union, found)


def _telling_keys(rows: DataFrame, nodes: DataFrame) -> DataFrame:
    """key, node and keys: of all keys that bring together the same nodes, one, and how many they are.

    ``rows`` has the documents (key, doc_id), ``nodes`` the node of each. Near copies share most of
    their keys, so few of these are left. Keys of a single node are left out.
    """
    path = new_output_dir(rows.sparkSession, "key-nodes")
    posted = written_to(rows.join(nodes, "doc_id").select("key", "node").distinct(), path)
    # Each node stands once under a key, so that equal hashes cannot cancel out.
    together = posted.groupBy("key").agg(
        F.count(F.lit(1)).alias("size"),
        F.min("node").alias("low"),
        F.max("node").alias("high"),
        F.bit_xor(F.xxhash64("node")).alias("nodes"),
    )
    alike = together.filter("size > 1").groupBy("size", "low", "high", "nodes")
    chosen = written(alike.agg(F.min("key").alias("key"), F.count(F.lit(1)).alias("keys")).select("key", "keys"), "telling-keys")
    told = written(posted.join(chosen, "key").select("key", "node", "keys"), "posted")
    give_back(posted, path)
    return told


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = WORDS, percent: int = PERCENT
) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id.

    Documents are linked when 100 * common >= percent * total shingles; component_id is the
    smallest id reachable by links. Null and empty texts are linked with nothing. Rows that share
    an id count as one document, rows without id have no component.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    described = written(
        texts.mapInArrow(_describe(words), "doc_id long, n_shingles long, digest binary, sketch array<long>"),
        "shingle-sets",
    )
    # Documents with equal sets are one node, named by the smallest id.
    equal = written(
        described.filter("n_shingles > 0").groupBy("digest").agg(F.min("doc_id").alias("node")), "equal-sets"
    )
    nodes = written(described.join(equal, "digest", "left").select("doc_id", "n_shingles", "node"), "nodes")
    words_of = [F.get("sketch", F.lit(i)).alias(f"word{i}") for i in range(SKETCH)]
    sketches = described.filter("n_shingles > 0").select(F.col("doc_id").alias("node"), F.col("n_shingles").alias("size"), *words_of)

    keys_path = new_output_dir(docs.sparkSession, "keys")
    keys = written_to(texts.mapInArrow(_post(words, percent), "doc_id long, key long"), keys_path)
    node_of = nodes.filter("node is not null").select("doc_id", "node").distinct()
    posted = _shared_keys(keys, lambda rows: _telling_keys(rows, node_of))
    give_back(keys, keys_path)
    wanted = posted.select(F.col("node").alias("doc_id")).distinct()
    sets_path = new_output_dir(docs.sparkSession, "sets")
    sets = written_to(
        texts.join(wanted, "doc_id", "left_semi").mapInArrow(_sets(words), "node long, elements binary"), sets_path
    )

    same_id = nodes.filter("node is not null and node != doc_id").select(F.col("node").alias("a"), F.col("doc_id").alias("b"))
    links = same_id.limit(0)
    labels = posted.select("node", F.col("node").alias("component")).limit(0)
    for seed in range(ROUNDS):
        links = links.union(_links(_drawn_together(posted, labels, seed), sketches, sets, percent))
        labels = connected_components(links)
    links = links.union(_remaining_links(posted, labels, sketches, sets, percent))
    give_back(sets, sets_path)
    labels = connected_components(links.union(same_id))
    return _labelled(nodes, labels, "doc_id", "component_id").select("doc_id", "n_shingles", "component_id")


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near duplicates of every document."""
    return near_duplicates(load(spark, tables_dir, "documents"))


def keep_one_of_each_group(docs: DataFrame, words: int, percent: int, from_files: bool = False) -> DataFrame:
    """The rows of ``docs`` that are the first of their group of near duplicates, by doc_id.

    Rows are told apart by a number of their own, so those without doc_id are compared too, and
    different texts that share one are judged each by itself. For ``from_files`` see numbered_rows.
    """
    numbered = numbered_rows(docs, from_files)
    texts = numbered.select("row", F.col("whole")["text"].alias("text"))
    groups = near_duplicates(texts, "row", words=words, percent=percent).withColumnRenamed("doc_id", "row")
    ids = numbered.select("row", F.col("whole")["doc_id"].alias("doc_id"))
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")
    first = (
        ids.join(groups, "row").groupBy("component_id").agg(F.min(place).alias("first")).select(F.col("first.row").alias("row"))
    )
    return marked_rows(numbered, first, "first").filter("first").select("whole.*")
