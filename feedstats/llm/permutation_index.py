"""Nearest vectors with a permutation index.

Vectors of a bounded sample serve as pivots. Every vector is described by its nearest pivots in
order of distance and posted under the first few of them. A query looks at the postings of its own
nearest pivots, ranks what it finds by the footrule distance between the two pivot orders, and
compares the vectors themselves of the best ranks.

How many postings to look at and how many ranks to compare depends on the vectors: where they form
clusters, few are enough. Both are fitted to the sample, whose true neighbours are known.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from feedstats.llm.common import written
from feedstats.sources.tables import load

# The sample is at most so large, and so many of its vectors are asked for their neighbours.
SAMPLE = 4096
ASKED = 256
# There are a quarter as many pivots as the square root of the vectors, and at least so many.
LEAST_PIVOTS = 64
# Under how many of these it is posted.
POSTED = 3
# Share of the sample's true neighbours that the postings, and then the ranks, have to keep.
FOUND = 0.985
NEIGHBOURS = 10
# Most postings and most queries, on average, that one task compares with each other.
CELL_POSTINGS = 20_000
CELL_QUERIES = 2_000
EVERY = 100


def usable_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """vec_id and vector in double precision, without the rows that cannot be compared: null and
    zero vectors, those holding nulls, NaNs or infinities, and those of an unusual length."""
    vector = F.col(vector_col).cast("array<double>")
    finite = F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    usable = vectors.select(F.col(id_col).alias("vec_id"), vector.alias("vector")).filter(
        F.coalesce(finite & F.exists(vector, lambda v: v != 0), F.lit(False))
    )
    usual = usable.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    return usable.filter(F.size("vector") == (usual["length"] if usual else 0))


def footrule(places: np.ndarray, prefix: int) -> np.ndarray:
    """Footrule distance of a pivot order to others, of which ``places`` has one row each: the
    places there of the order's own pivots. A pivot outside of a prefix stands right behind it."""
    moved = np.abs(places - np.arange(prefix)).sum(1)
    return moved + prefix * (prefix + 1) // 2 - (prefix - places).sum(1)


def _orders(vectors: np.ndarray, pivots: np.ndarray, prefix: int) -> np.ndarray:
    """The nearest pivots of each vector in order; ties go to the lower pivot."""
    return np.argsort((pivots**2).sum(1) - 2 * vectors @ pivots.T, axis=1, kind="stable")[:, :prefix]


def _places(orders: np.ndarray, pivots: int) -> np.ndarray:
    """Where each pivot stands in each order; behind it if it does not."""
    places = np.full((len(orders), pivots), orders.shape[1], np.int16)
    np.put_along_axis(places, orders, np.arange(orders.shape[1], dtype=np.int16)[None], 1)
    return places


class Index(NamedTuple):
    """The pivots, the sample's places, and what was fitted to the sample."""

    pivots: np.ndarray
    prefix: int
    # Of how many nearest pivots a query looks at the postings.
    probes: int
    # The share of all vectors, by rank, that a query compares.
    share: float
    places: np.ndarray

    def reach(self, order: np.ndarray) -> int:
        """The footrule distance up to which the vectors of the best ranks lie, judged by the sample."""
        if self.share >= 1:
            return self.prefix * (self.prefix + 1)
        distances = np.sort(footrule(self.places[:, order], self.prefix))
        return int(distances[min(len(distances) - 1, int(self.share * len(distances)))])


def fit_index(sample: np.ndarray, pivots: int, posted: int = POSTED, k: int = NEIGHBOURS, found: float = FOUND) -> Index:
    """An index with the first vectors of the sample as pivots. The others tell how far to look; if
    they are too few for that, a query looks at all postings of its pivots."""
    centres, rest = sample[:pivots], sample[pivots:]
    prefix = min(len(centres), max(LEAST_PIVOTS, pivots) // 2)
    if len(rest) < 2 * ASKED:
        return Index(centres, prefix, prefix, 1.0, np.empty((0, len(centres)), np.int16))
    orders = _orders(rest, centres, prefix)
    places = _places(orders, len(centres))
    probes, ranks = [], []
    for i in range(ASKED):
        distances = ((rest - rest[i]) ** 2).sum(1)
        distances[i] = np.inf
        nearest = np.argpartition(distances, k)[:k]
        probes.extend(places[i][orders[nearest, :posted]].min(1) + 1)
        ranking = footrule(places[:, orders[i]], prefix)
        ranks.extend(np.searchsorted(np.sort(ranking), ranking[nearest], "right") / len(rest))
    return Index(centres, prefix, min(prefix, int(np.quantile(probes, found))), float(np.quantile(ranks, found)), places)


def _describe(vectors: DataFrame, index: Index) -> DataFrame:
    """Adds each vector's nearest pivots in order, and for queries the footrule distance to compare up to."""

    def order(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                orders = _orders(np.stack(batch["vector"]), index.pivots, index.prefix)
                reach = [index.reach(own) if asks else 0 for own, asks in zip(orders, batch["is_query"])]
                yield batch.assign(pivots=list(orders), reach=reach)

    return vectors.mapInPandas(
        order, "vec_id long, vector array<double>, is_query boolean, pivots array<long>, reach long"
    )


def _compare(pivot: int, queries: pd.DataFrame, postings: pd.DataFrame, index: Index, posted: int, k: int) -> pd.DataFrame:
    """The k nearest postings of each query. A vector that the query also finds under an earlier
    pivot is left to that one."""
    ids, vectors, orders = postings["vec_id"].to_numpy(), np.stack(postings["vector"]), np.stack(postings["pivots"])
    places = _places(orders, len(index.pivots))
    found = []
    for query, vector, order, reach in zip(*(queries[c] for c in ("vec_id", "vector", "pivots", "reach"))):
        asked = np.isin(np.arange(len(index.pivots)), order[: index.probes])
        first = orders[np.arange(len(ids)), asked[orders[:, :posted]].argmax(1)]
        rows = np.flatnonzero((first == pivot) & (ids != query))
        rows = rows[footrule(places[rows][:, order], index.prefix) <= reach]
        scores = np.sqrt(((vectors[rows] - vector) ** 2).sum(1))
        best = np.lexsort((ids[rows], scores))[:k]
        found.append(pd.DataFrame({"query_id": query, "vec_id": ids[rows][best], "score": scores[best]}))
    return pd.concat(found)


def nearest_vectors(
    vectors: DataFrame,
    queries: Column,
    k: int = NEIGHBOURS,
    pivots: int | None = None,
    posted: int = POSTED,
    found: float = FOUND,
) -> DataFrame:
    """query_id, rank, vec_id, score: the k nearest other vectors found for each query.

    ``vectors`` has vec_id and vector (see usable_vectors); ``queries`` says which rows are
    queries. score is the Euclidean distance; ties go to the smaller id. The sample are the
    vectors with the smallest hashes, so reruns agree; unless given, the number of pivots grows with
    the square root of the vectors. Vectors that are equal to a great many
    others are dealt to several tasks, as are their queries.
    """
    drawn = vectors.select("vector").distinct().orderBy(F.xxhash64("vector"), "vector").limit(SAMPLE)
    sample = np.array([r.vector for r in drawn.collect()])
    if not len(sample):
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    pivots = pivots or min(SAMPLE // 4, max(LEAST_PIVOTS, int(vectors.count() ** 0.5 / 4)))
    index = fit_index(sample, pivots, posted, k, found)
    marked = vectors.withColumn("is_query", F.coalesce(queries, F.lit(False)))
    described = written(_describe(marked, index), "vector-orders")

    # Every vector under its first pivots, every query under the pivots whose postings it looks at.
    listed = described.select("vec_id", "vector", "pivots", F.explode(F.slice("pivots", 1, posted)).alias("pivot"))
    asking = described.filter("is_query").select(
        "vec_id", "vector", "pivots", "reach", F.explode(F.slice("pivots", 1, index.probes)).alias("pivot")
    )
    sizes = [{r.pivot: r["count"] for r in rows.groupBy("pivot").count().collect()} for rows in (listed, asking)]

    def parts(rows: int, most: int) -> Column:
        """To how many tasks a pivot's postings (0) or queries (1) are dealt."""
        wanted = [max(1, -(-sizes[rows].get(p, 0) // most)) for p in range(len(index.pivots))]
        return F.get(F.array(*map(F.lit, wanted)), F.col("pivot").cast("int")).cast("long")

    posting_parts, query_parts = parts(0, CELL_POSTINGS), parts(1, CELL_QUERIES)

    def every(count: Column) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), count - 1))

    own = F.xxhash64("vec_id")
    postings = listed.withColumn("part", F.pmod(own, posting_parts)).withColumn("query_part", every(query_parts))
    asked = asking.withColumn("query_part", F.pmod(own, query_parts)).withColumn("part", every(posting_parts))
    cell = ["pivot", "part", "query_part"]

    def compare(key: tuple, queries: pd.DataFrame, postings: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or postings.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return _compare(key[0], queries, postings, index, posted, k)

    nearby = asked.groupBy(*cell).cogroup(postings.groupBy(*cell)).applyInPandas(
        compare, "query_id long, vec_id long, score double"
    )
    nearest = W.partitionBy("query_id").orderBy("score", "vec_id")
    return nearby.withColumn("rank", F.row_number().over(nearest)).filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    vectors = usable_vectors(load(spark, tables_dir, "embeddings"))
    return nearest_vectors(vectors, F.col("vec_id") % EVERY == 0)
