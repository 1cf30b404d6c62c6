"""URL rules and host lists applied with Bloom filter cascades.

Which keys of the corpus are listed is first settled exactly, by grouping the distinct keys of
all URLs with the lists. That answer is then encoded: a Bloom filter holds the listed keys, a
second one the other keys that the first takes for listed, a third the listed keys that the
second takes for others, and so on until no key is mistaken. The small cascade goes to every
task, and URLs are judged where they lie: exactly, and without a join.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedstats.llm.common import written
from feedstats.sources.tables import load

BLOCK_RULES = ("net/", "example.com/de/")
ALLOW_RULES = ("example.net/en/", "org/fr/")
# Words in host names of the unwanted kinds: gambling, adult, medicine and advertising spam.
UNWANTED_WORDS = ("ads", "adult", "bets", "casino", "pills", "porn", "spam")

BITS_PER_KEY = 10
HASHES = 7
# Filters are filled in blocks of so many bits, each by one task; hashes spread keys evenly over them.
BLOCK_BITS = 1 << 20
# A cascade goes to every task, so the listed keys found in the corpus must fit this size.
MOST_FILTER_BYTES = 256 << 20

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def split_url(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path; both empty for a null url or one without ``://``."""
    pattern = r"(?s)\A.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(url, F.lit(""))
    return F.translate(F.regexp_extract(url, pattern, 1), UPPER, LOWER), F.regexp_extract(url, pattern, 2)


def _positions(first: np.ndarray, second: np.ndarray, level: int, bits: int) -> np.ndarray:
    """The bits of each key, one row per hash. Every level hashes anew, so that keys mistaken by
    one filter are no likelier to be mistaken by the next."""
    turn = np.arange(1, HASHES + 1, dtype=np.uint64)[:, None] + np.uint64(level * HASHES)
    mixed = first.astype(np.uint64) + turn * (second.astype(np.uint64) | np.uint64(1))
    for factor in (0xBF58476D1CE4E5B9, 0x94D049BB133111EB):
        mixed = (mixed ^ (mixed >> np.uint64(30))) * np.uint64(factor)
    return (mixed ^ (mixed >> np.uint64(31))) % np.uint64(bits)


class Cascade:
    """Bloom filters, each a bit array; a key is listed if the first one it is missing from is
    the second, fourth, ... or if it is in an odd number of filters that are all there is."""

    def __init__(self, levels: list[np.ndarray]):
        self.levels = levels

    def listed(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        missing_from = np.full(len(first), len(self.levels))
        left = np.arange(len(first))
        for level, words in enumerate(self.levels):
            at = _positions(first[left], second[left], level, len(words) * 32)
            found = ((words[at >> np.uint64(5)] >> (at & np.uint64(31)).astype(np.uint32)) & 1).all(0)
            missing_from[left[~found]] = level
            left = left[found]
        return missing_from % 2 == 1


def _filter_of(keys: DataFrame, level: int) -> np.ndarray | None:
    """The Bloom filter of all keys (columns first, second), put together by Spark."""
    count = keys.count()
    if not count:
        return None
    size = -(-count * BITS_PER_KEY // 32)
    if size * 4 > MOST_FILTER_BYTES:
        raise ValueError(f"{count} listed keys need a filter of more than {MOST_FILTER_BYTES} bytes")

    def places(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            at = _positions(batch["first"].to_numpy(), batch["second"].to_numpy(), level, size * 32).ravel().astype(np.int64)
            yield pd.DataFrame({"block": at // BLOCK_BITS, "bit": at % BLOCK_BITS})

    def fill(key: tuple[int], rows: pd.DataFrame) -> pd.DataFrame:
        bits = np.zeros(BLOCK_BITS, np.uint8)
        bits[rows["bit"]] = 1
        return pd.DataFrame({"block": [key[0]], "bytes": [np.packbits(bits, bitorder="little").tobytes()]})

    filled = np.zeros(-(-size * 32 // BLOCK_BITS) * BLOCK_BITS // 32, np.uint32)
    bits = keys.select("first", "second").mapInPandas(places, "block long, bit long")
    for block, data in bits.groupBy("block").applyInPandas(fill, "block long, bytes binary").toLocalIterator():
        start = block * BLOCK_BITS // 32
        filled[start : start + BLOCK_BITS // 32] = np.frombuffer(data, "<u4")
    filled = filled[:size]
    return filled


def build_cascade(keys: DataFrame) -> Cascade:
    """A cascade that tells the listed keys from the others. ``keys`` holds every key that will be
    asked for, as two hashes (first, second), and whether it is listed."""
    levels: list[np.ndarray] = []
    wanted, others = keys.filter("listed"), keys.filter("not listed")
    while (words := _filter_of(wanted, len(levels))) is not None:
        level = len(levels)
        levels.append(words)
        shared = keys.sparkSession.sparkContext.broadcast(words)

        def mistaken(batches: Iterator[pd.DataFrame], shared=shared, level=level) -> Iterator[pd.DataFrame]:
            for batch in batches:
                at = _positions(batch["first"].to_numpy(), batch["second"].to_numpy(), level, len(shared.value) * 32)
                hit = (shared.value[at >> np.uint64(5)] >> (at & np.uint64(31)).astype(np.uint32)) & 1
                yield batch[hit.all(0)]

        # The other side's keys that this filter holds too are what the next one has to hold.
        wanted, others = written(others.mapInPandas(mistaken, others.schema), "mistaken-keys"), wanted
    return Cascade(levels)


def _keys(host: Column, path: Column, shapes: list[tuple[int, int]]) -> Column:
    """What a URL can be listed as, longest first: the last labels of its host and the beginning
    of its path, in the lengths that occur in the lists."""
    keys = [
        F.when(
            (F.length(path) >= length) & (F.size(F.split(host, "[.]")) >= labels),
            F.concat(F.substring_index(host, ".", -labels), F.substring(path, 1, length)),
        )
        for labels, length in shapes
    ]
    return F.reverse(F.array_sort(F.array_compact(F.array(*keys)), lambda a, b: F.length(a) - F.length(b)))


def judge_urls(pages: DataFrame, lists: DataFrame, id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """page_id, host, path and, for every list, the longest key that fits the URL, or null.

    ``lists`` has list (a few names) and key: a host directly followed by the beginning of a
    path, as in ``example.net/en/``. A key fits its host and all subdomains; a bare host fits
    every path, an empty one too.
    """
    host, path = split_url(F.col(url_col))
    urls = pages.select(F.col(id_col).alias("page_id"), host.alias("host"), path.alias("path"))
    key_host = F.substring_index("key", "/", 1)
    shapes = [
        tuple(r)
        for r in lists.select(F.size(F.split(key_host, "[.]")), F.length("key") - F.length(key_host)).distinct().collect()
    ]
    names = sorted(r[0] for r in lists.select("list").distinct().collect())
    urls = urls.withColumn("keys", _keys(F.col("host"), F.col("path"), sorted(shapes)))
    asked = urls.select(F.explode("keys").alias("key"), F.lit(None).cast("string").alias("list"))
    hashes = F.xxhash64("key").alias("first"), F.xxhash64("key", F.lit("second")).alias("second")
    known = written(
        asked.distinct()
        .unionByName(lists.select("key", "list"))
        .groupBy("key")
        .agg(
            F.bool_or(F.col("list").isNull()).alias("_asked"),
            *[F.coalesce(F.bool_or(F.col("list") == name), F.lit(False)).alias(name) for name in names],
        )
        .filter("_asked")  # what no URL asks for need not be in a filter
        .select(*hashes, *names),
        "url-keys",
    )
    cascades = pages.sparkSession.sparkContext.broadcast(
        [build_cascade(known.select("first", "second", F.col(name).alias("listed"))) for name in names]
    )

    @F.pandas_udf("array<int>")
    def lists_of(first: pd.Series, second: pd.Series) -> pd.Series:
        """For every key of a URL, the lists it is on, one bit each."""
        ends = np.cumsum([len(f) for f in first])
        if not len(ends) or not ends[-1]:
            return pd.Series([np.zeros(0, np.int32)] * len(first))
        a, b = np.concatenate(first.to_list()), np.concatenate(second.to_list())
        bits = reduce(np.bitwise_or, [c.listed(a, b).astype(np.int32) << i for i, c in enumerate(cascades.value)])
        return pd.Series(np.split(bits, ends[:-1]))

    found = urls.withColumn(
        "on", lists_of(F.transform("keys", lambda k: F.xxhash64(k)), F.transform("keys", lambda k: F.xxhash64(k, F.lit("second"))))
    )

    def longest(bit: int) -> Column:
        return F.get(F.filter("keys", lambda k, i: F.get("on", i).bitwiseAND(1 << bit) != 0), F.lit(0))

    return found.select("page_id", "host", "path", *[longest(i).alias(name) for i, name in enumerate(names)])


def unwanted_hosts(pages: DataFrame, url_col: str = "url") -> DataFrame:
    """The distinct hosts that have one of the unwanted words between dots or hyphens, as keys."""
    host = split_url(F.col(url_col))[0]
    word = rf"(^|[.-])({'|'.join(UNWANTED_WORDS)})([.-]|$)"
    return pages.select(host.alias("key")).filter(host.rlike(word)).distinct()


def judged_pages(spark: SparkSession, tables_dir: str, unwanted: DataFrame | None = None) -> DataFrame:
    """Every page's host, path, rule and verdict. Where no rule fits, unwanted hosts are blocked.

    ``unwanted`` is a blocklist of any length, its first column the hosts (lower case), which stand for
    their subdomains too. Without one, hosts are unwanted that name an unwanted kind of site.
    """
    pages = load(spark, tables_dir, "pages")
    hosts = unwanted_hosts(pages) if unwanted is None else unwanted.select(F.col(unwanted.columns[0]).alias("key")).dropna()
    rules = [("block", key) for key in BLOCK_RULES] + [("allow", key) for key in ALLOW_RULES]
    lists = reduce(
        DataFrame.unionByName,
        [spark.range(1).select(F.lit(name).alias("list"), F.lit(key).alias("key")) for name, key in rules],
    ).unionByName(hosts.select(F.lit("unwanted").alias("list"), "key"))
    allow, block = F.col("allow"), F.col("block")
    if_longer = F.coalesce(F.length(allow), F.lit(0)) > F.coalesce(F.length(block), F.lit(0))
    rule = F.when(if_longer, allow).otherwise(block)
    judged = judge_urls(pages, lists)
    unwanted = F.col("unwanted") if "unwanted" in judged.columns else F.lit(None)
    blocked = F.when(rule.isNotNull(), ~if_longer).otherwise(unwanted.isNotNull())
    return judged.select(
        "page_id", "host", "path", rule.alias("rule"), F.when(blocked, "block").otherwise("allow").alias("verdict")
    )
