"""Phrases whose words occur together more often than apart.

Every word of the corpus starts a window of up to five words, behind the name of its language. Sorted,
the windows form a stream in which all occurrences of a phrase are neighbours, because they begin with
its words: one pass over it counts the phrases of every length. Ranges of the stream are read by
different tasks; a phrase that reaches over the end of a range is added up afterwards. Where the ranges
end is drawn from the windows of a few documents, so that texts are split into words only once. It
decides how even the tasks are, not what they count.

The frequent phrases are then kept in two orders, by their first words and by their last words.
Merging the candidates with these streams gives the counts of the two parts of every cut, and the
count of the best phrase that is one word longer on either side.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from functools import partial
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedstats.llm.common import written
from feedstats.sources.tables import load

LONGEST = 5
LEAST_COUNT = 100
TOP = 2000
UNKNOWN_LANGUAGE = "und"

PIECE_ENDS = re.compile(rb"[.,;:!?\n-\r]")
# Different windows that a task counts before it hands them on.
COUNTED_WINDOWS = 400_000

# Documents for each range of windows, and in all, from which its end is drawn, and one of how many windows counts.
SAMPLED_DOCUMENTS = 40
MOST_SAMPLED_DOCUMENTS = 500_000
SAMPLED_WINDOWS = 100

Batches = Iterator[pa.RecordBatch]


def _windows_of(text: str | None) -> Iterator[Iterator[bytes]]:
    """For each piece of a text, its windows: LONGEST words with a space between, missing ones empty."""
    for piece in PIECE_ENDS.split((text or "").encode().lower()):
        words = piece.split()
        if words:
            padded = words + [b""] * LONGEST
            yield map(b" ".join, zip(*(padded[i : len(words) + i] for i in range(LONGEST))))


def _language_word(lang: str) -> bytes:
    """The name of a language as a word without spaces."""
    return quote(lang).encode() + b" "


def _sampled_windows(batches: Batches) -> Batches:
    """Every so many windows of the texts."""
    passed = 0
    for batch in batches:
        found = []
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            for windows in _windows_of(text.as_py()):
                for window in windows:
                    passed += 1
                    if passed % SAMPLED_WINDOWS == 0:
                        found.append(_language_word(lang) + window)
        yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary())], ["window"])


def _range_ends(rows: DataFrame, ranges: int) -> list[bytes]:
    """Windows that divide the sorted windows of all rows into about equal ranges."""
    sampled = min(SAMPLED_DOCUMENTS * ranges, MOST_SAMPLED_DOCUMENTS) / max(1, rows.count())
    drawn = rows.sample(min(1.0, sampled), seed=1).mapInArrow(_sampled_windows, "window binary")
    windows = sorted(bytes(row.window) for row in drawn.collect())
    return [windows[len(windows) * i // ranges] for i in range(1, ranges)] if windows else []


def _windows(most: int, ends: list[bytes]) -> Callable[[Batches], Batches]:
    """range, window, count. A window is the word of its language and LONGEST words.

    Equal windows are counted together until there are ``most`` different ones.
    """

    def windows(batches: Batches) -> Batches:
        counts: dict[str, Counter] = defaultdict(Counter)

        def counted() -> pa.RecordBatch:
            found = [word + window for word, of_lang in ((_language_word(lang), c) for lang, c in counts.items()) for window in of_lang]
            numbers = [number for of_lang in counts.values() for number in of_lang.values()]
            counts.clear()
            ranges = pa.array(list(map(partial(bisect_right, ends), found)), pa.int32())
            columns = [ranges, pa.array(found, pa.binary()).cast(pa.string()), pa.array(numbers, pa.int64())]
            return pa.RecordBatch.from_arrays(columns, ["range", "window", "count"])

        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                of_lang = counts[lang]
                for found in _windows_of(text.as_py()):
                    of_lang.update(found)
                if sum(map(len, counts.values())) > most:
                    yield counted()
        yield counted()

    return windows


def _by_language(batches: Batches) -> Batches:
    """lang, window, count: windows without the word of their language, and that word."""
    for batch in batches:
        parts = pc.split_pattern(batch.column(0), " ", max_splits=1)
        columns = [pc.list_element(parts, 0), pc.list_element(parts, 1), batch.column(1)]
        yield pa.RecordBatch.from_arrays(columns, ["lang", "window", "count"])


def _phrase_counts(least_count: int) -> Callable[[Batches], Batches]:
    """lang, words, phrase, count for the phrases of a sorted range of windows.

    Phrases below ``least_count`` are left out, unless they stand at an end of the range, where more
    of them may follow in the next one. The phrase without words counts the words of a language.
    """
    names = ["lang", "words", "phrase", "count"]

    def count(batches: Batches) -> Batches:
        # For each length, the phrase that the stream is in: lang, phrase, count, whether it began the range.
        within: list = [None] * (LONGEST + 1)
        for batch in batches:
            if not batch.num_rows:
                continue
            lang = batch.column(0)
            words = pc.split_pattern(batch.column(1), " ")
            counts = batch.column(2).to_numpy()
            for length in range(LONGEST + 1):
                phrase = pc.binary_join(pc.list_slice(words, 0, length), " ") if length else pa.repeat("", len(lang))
                changes = pc.or_(pc.not_equal(phrase[1:], phrase[:-1]), pc.not_equal(lang[1:], lang[:-1]))
                begins = np.flatnonzero(np.append(True, changes.to_numpy(zero_copy_only=False)))
                sums = np.add.reduceat(counts, begins)
                first = lang[0].as_py(), phrase[0].as_py()
                before = within[length]
                out = []
                if before and before[:2] == first:
                    sums[0] += before[2]
                    began = before[3]
                else:
                    if before and (before[3] or before[2] >= least_count):
                        out.append(before[:3])
                    began = before is None
                last = int(begins[-1])
                if len(begins) > 1:
                    if began or sums[0] >= least_count:
                        out.append((*first, int(sums[0])))
                    inner = np.flatnonzero(sums[1:-1] >= least_count) + 1
                    rows = pa.array(begins[inner])
                    yield _counted(lang.take(rows), length, phrase.take(rows), sums[inner])
                    began = False
                within[length] = (lang[last].as_py(), phrase[last].as_py(), int(sums[-1]), began)
                if out:
                    langs, phrases, numbers = zip(*out)
                    yield _counted(pa.array(langs, pa.string()), length, pa.array(phrases, pa.string()), np.array(numbers))
        for length, last in enumerate(within):
            if last:
                yield _counted(pa.array([last[0]], pa.string()), length, pa.array([last[1]], pa.string()), np.array([last[2]]))

    def _counted(lang: pa.Array, length: int, phrase: pa.Array, count: np.ndarray) -> pa.RecordBatch:
        words = pa.array(np.full(len(count), length, np.int32))
        return pa.RecordBatch.from_arrays([lang, words, phrase, pa.array(count, pa.int64())], names)

    return count


def _lowest_cut(batches: Batches) -> Batches:
    """The lowest-scoring cut of each phrase, in whole numbers of any length."""
    for batch in batches:
        kept = []
        for a, n, cuts in zip(*(batch.column(i).to_pylist() for i in (2, 3, 4))):
            kept.append(min((1000 * a * n // (cut["l"] * cut["r"]), cut["k"], cut["l"], cut["r"]) for cut in cuts))
        score, _, l, r = (pa.array(column, pa.int64()) for column in zip(*kept)) if kept else [pa.array([], pa.int64())] * 4
        columns = [batch.column(0), batch.column(1), batch.column(2), l, r, batch.column(3), score]
        yield pa.RecordBatch.from_arrays(columns, ["lang", "phrase", "a", "l", "r", "n", "score"])


def frequent_phrases(
    docs: DataFrame, text_col: str = "text", lang_col: str = "lang", least_count: int = LEAST_COUNT
) -> DataFrame:
    """lang, words, phrase, count of every phrase of one to five words that occurs ``least_count`` times.

    Overlapping occurrences count. Rows of 0 words hold the number of all words of a language. A-Z
    count as a-z; phrases end at punctuation and line ends. Null texts are empty, a null language
    is 'und'.
    """
    rows = docs.select(
        F.coalesce(F.col(lang_col).cast("string"), F.lit(UNKNOWN_LANGUAGE)).alias("lang"), F.col(text_col).alias("text")
    )
    ranges = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    split = _windows(COUNTED_WINDOWS, _range_ends(rows, ranges))
    windows = rows.mapInArrow(split, "range int, window string, count long")
    stream = windows.repartitionById(ranges, "range").select("window", "count").sortWithinPartitions("window")
    count = _phrase_counts(least_count)
    counts = stream.mapInArrow(lambda batches: count(_by_language(batches)), "lang string, words int, phrase string, count long")
    # A window that ends early gives its last phrase again for every longer length.
    named = counts.filter("words = 0 or (phrase != '' and not endswith(phrase, ' '))")
    totals = named.groupBy("lang", "words", "phrase").agg(F.sum("count").alias("count"))
    return totals.filter((F.col("words") == 0) | (F.col("count") >= least_count)).withColumn("lang", F.url_decode("lang"))


def mine_phrases(
    docs: DataFrame, text_col: str = "text", lang_col: str = "lang", least_count: int = LEAST_COUNT, top: int = TOP
) -> DataFrame:
    """lang, rank, phrase, a, l, r, n, score: the ``top`` phrases of two to five words of each language.

    a, l and r count the phrase and the two parts of its lowest-scoring cut, n all words; the score
    is 1000 * a * n / (l * r), rounded down. Phrases that nearly always stand in a longer one are
    left out. Equal scores are ordered by a, then by phrase.
    """
    counts = written(frequent_phrases(docs, text_col, lang_col, least_count), "phrase-counts")
    phrases = counts.filter("words > 0")
    candidates = phrases.filter("words > 1").withColumn("split", F.split("phrase", " "))

    # Phrases by their first and by their last words: the streams that the candidates are merged with.
    def part(name: str, count: str) -> DataFrame:
        return phrases.select("lang", F.col("phrase").alias(name), F.col("count").alias(count)).hint("merge")

    def words(begin, length):
        return F.array_join(F.slice("split", begin, length), " ")

    cuts = candidates.select("lang", "phrase", "split", "words", "count", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    cuts = cuts.select(
        "lang", "phrase", "count", "k",
        words(F.lit(1), F.col("k")).alias("head"),
        words(F.col("k") + 1, F.col("words") - F.col("k")).alias("tail"),
    )
    parted = (
        cuts.join(part("head", "l"), ["lang", "head"])
        .join(part("tail", "r"), ["lang", "tail"])
        .groupBy("lang", "phrase", F.col("count").alias("a"))
        .agg(F.collect_list(F.struct("k", "l", "r")).alias("cuts"))
    )
    sizes = counts.filter("words = 0").select("lang", F.col("count").alias("n"))
    scored = parted.join(sizes, "lang").select("lang", "phrase", "a", "n", "cuts").mapInArrow(
        _lowest_cut, "lang string, phrase string, a long, l long, r long, n long, score long"
    )

    # Every occurrence of a longer phrase is one of each shorter phrase in it: if one of the longer
    # phrases is as frequent, so is one that has a single word more.
    longer = candidates.filter("words > 2").select(
        "lang",
        F.explode(F.array(words(F.lit(1), F.col("words") - 1), words(F.lit(2), F.col("words") - 1))).alias("phrase"),
        F.col("count").alias("longer"),
    )
    extended = longer.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    kept = scored.join(extended.hint("merge"), ["lang", "phrase"], "left").filter("longer is null or longer < a")
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def corpus_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The strongest phrases of each language of the documents."""
    return mine_phrases(load(spark, tables_dir, "documents"))
