"""Language identification with averaged subword embeddings.

A text is the average of the embeddings of its subwords, runs of two to four bytes, which are
hashed to a fixed number of rows. A softmax layer on the average gives the languages'
probabilities. Both are trained by stochastic gradient descent in numpy on a bounded sample of
labelled documents. Part of the sample is held back to set the softmax temperature, so that
scores are honest probabilities, and the score below which a prediction is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedstats.llm.common import text_or_empty
from feedstats.sources.tables import load

BUCKETS = 1 << 15
DIMENSIONS = 16
SUBWORDS = (2, 3, 4)
# Labelled documents per language that the model is fitted on, and the part held back.
SAMPLE = 500
HELD_BACK = 0.25
EPOCHS = 6
RATE = 0.5
# A prediction is rejected below the score that all but this share of the right predictions on
# held-back documents reach, and never at or above REJECT_MOST.
REJECT_SHARE = 0.001
REJECT_MOST = 0.5
UNKNOWN = "und"
# Bytes of text that are hashed at a time.
CHUNK = 1 << 20


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # one row per bucket: what a subword adds to each language's score
    temperature: float
    reject_below: float


def _subwords(data: np.ndarray, size: int) -> np.ndarray:
    """Bucket of the run of ``size`` bytes that starts at each byte; A-Z count as a-z."""
    mixed = np.full(len(data) - size + 1, size, np.uint32)
    for i in range(size):
        mixed = (mixed ^ data[i:len(data) - size + 1 + i]) * np.uint32(0x9E3779B1)
        mixed ^= mixed >> np.uint32(15)
    return mixed & np.uint32(BUCKETS - 1)


def _chunks(text: str) -> Iterator[np.ndarray]:
    """The whole text as padded lower-case bytes, in parts that overlap by the longest subword."""
    data = np.frombuffer(f" {text}   ".encode(), np.uint8)
    data = data + ((data >= 65) & (data <= 90)).astype(np.uint8) * np.uint8(32)
    for start in range(0, len(data) - max(SUBWORDS) + 1, CHUNK):
        yield data[start:start + CHUNK + max(SUBWORDS) - 1]


def _bucket_counts(text: str) -> np.ndarray:
    counts = np.zeros(BUCKETS, np.int64)
    for chunk in _chunks(text):
        starts = len(chunk) - max(SUBWORDS) + 1
        for size in SUBWORDS:
            counts += np.bincount(_subwords(chunk, size)[:starts], minlength=BUCKETS)
    return counts


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang, text in zip(batch.column(0), batch.column(1)):
            counts = _bucket_counts(text.as_py())
            buckets = np.flatnonzero(counts).astype(np.int32)
            shares = (counts[buckets] / counts.sum()).astype(np.float32)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang.as_py()]), pa.array([buckets.tobytes()]), pa.array([shares.tobytes()])],
                ["lang", "buckets", "shares"],
            )


def _softmax(scores: np.ndarray) -> np.ndarray:
    scores = np.exp(scores - scores.max(-1, keepdims=True))
    return scores / scores.sum(-1, keepdims=True)


def train(labelled: DataFrame, sample: int = SAMPLE) -> LanguageModel | None:
    """Fit a model on at most about ``sample`` different texts per language; columns lang and text.

    The sample is drawn by a hash of the text, so reruns agree. Copies of a text count once.
    Returns None without labels.
    """
    labelled = labelled.filter("lang is not null and text is not null").select("lang", "text", F.xxhash64("text").alias("hash"))
    sizes = {r["lang"]: r["count"] for r in labelled.select("lang", "hash").distinct().groupBy("lang").count().collect()}
    if not sizes:
        return None
    share = F.coalesce(*[F.when(F.col("lang") == lang, F.lit(sample / n)) for lang, n in sizes.items()])
    drawn = labelled.filter(F.pmod("hash", F.lit(1 << 20)) < share * (1 << 20)).dropDuplicates(["lang", "hash"])
    rows = drawn.select("lang", "text").mapInArrow(_features, "lang string, buckets binary, shares binary")
    rows = sorted((r.lang, bytes(r.buckets), bytes(r.shares)) for r in rows.toLocalIterator())
    return _fit([(lang, np.frombuffer(b, np.int32), np.frombuffer(s, np.float32)) for lang, b, s in rows], sorted(sizes))


def _fit(rows: list[tuple[str, np.ndarray, np.ndarray]], languages: list[str]) -> LanguageModel:
    random = np.random.default_rng(0)
    order = random.permutation(len(rows))
    held_back = order[: int(len(rows) * HELD_BACK)]
    fitted = order[len(held_back):]
    embeddings = random.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32)
    layer = np.zeros((DIMENSIONS, len(languages)), np.float32)
    steps = EPOCHS * len(fitted)
    for epoch in range(EPOCHS):
        for step, i in enumerate(random.permutation(fitted)):
            lang, buckets, shares = rows[i]
            rate = RATE * (1 - (epoch * len(fitted) + step) / steps)
            text = shares @ embeddings[buckets]
            error = _softmax(text @ layer)
            error[languages.index(lang)] -= 1
            back = layer @ error
            layer -= rate * np.outer(text, error)
            # Shares are small; scaling by their norm gives short and long texts equal steps.
            embeddings[buckets] -= (rate / (shares @ shares)) * np.outer(shares, back)
    weights = embeddings @ layer

    judged = held_back if len(held_back) else fitted
    scores = np.array([rows[i][2] @ weights[rows[i][1]] for i in judged]).reshape(-1, len(languages))
    right = np.array([languages.index(rows[i][0]) for i in judged], int)

    def loss(temperature: float) -> float:
        return -np.log(_softmax(scores / temperature)[np.arange(len(right)), right] + 1e-12).sum()

    temperature = min(np.geomspace(0.05, 20, 60), key=loss)
    chances = _softmax(scores / temperature)
    sure = chances.max(1)[chances.argmax(1) == right]
    reject_below = min(np.quantile(sure, REJECT_SHARE), REJECT_MOST) if len(sure) else 0.0
    return LanguageModel(languages, weights, float(temperature), float(reject_below))


def _judged(model: LanguageModel | None, texts: pa.Array, readable: pa.Array) -> tuple[list[str], list[float], list[bool]]:
    """Language, score and whether it is rejected, for each text; ``readable`` ones have a letter."""
    languages, chances = [], []
    for text, has_letter in zip(texts, readable.to_pylist()):
        if not has_letter or model is None:
            languages.append(UNKNOWN)
            chances.append(0.0)
            continue
        total, seen = np.zeros(len(model.languages)), 0
        for chunk in _chunks(text.as_py()):
            starts = len(chunk) - max(SUBWORDS) + 1
            for size in SUBWORDS:
                total += model.weights[_subwords(chunk, size)[:starts]].sum(0, dtype=np.float64)
                seen += starts
        chance = _softmax(total / seen / model.temperature)
        languages.append(model.languages[int(chance.argmax())])
        chances.append(float(chance.max()))
    rejected = [model is None or c < model.reject_below or lang == UNKNOWN for lang, c in zip(languages, chances)]
    return languages, chances, rejected


def identify(docs: DataFrame, model: LanguageModel | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, lang_pred, score, rejected.

    A text that is null or has no letter is "und" with score 0, as is every text where there
    was nothing to learn from; it is rejected, as are predictions with too low a score.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages, chances, rejected = _judged(shared.value, batch.column(1), batch.column(2))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(languages, pa.string()), pa.array(chances, pa.float64()), pa.array(rejected, pa.bool_())],
                ["doc_id", "lang_pred", "score", "rejected"],
            )

    readable = text_or_empty(text_col).rlike(r"\p{L}")
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col), readable).mapInArrow(
        predict, "doc_id long, lang_pred string, score double, rejected boolean"
    )


def held_out(doc_id: str) -> F.Column:
    """Whether a document is kept from training: a quarter of all, by the CRC of the id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, predicted from its text alone."""
    docs = load(spark, tables_dir, "documents")
    model = train(docs.filter(~held_out("doc_id")))
    return identify(docs, model).select("doc_id", held_out("doc_id").alias("held_out"), "lang_pred", "score", "rejected")


def keep_identified(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows whose language is recognised; model and threshold come from ``docs``.

    Every row is judged by its own text, whatever its id is.
    """
    shared = docs.sparkSession.sparkContext.broadcast(train(docs.filter(~held_out("doc_id"))))
    text = docs.columns.index(text_col)

    def accepted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *columns, readable = batch.columns
            _, _, rejected = _judged(shared.value, columns[text], readable)
            rows = pa.RecordBatch.from_arrays(columns, batch.schema.names[:-1])
            yield rows.filter(pa.array([not r for r in rejected], pa.bool_()))

    readable = text_or_empty(text_col).rlike(r"\p{L}").alias("__readable")
    return docs.select("*", readable).mapInArrow(accepted, docs.schema)
