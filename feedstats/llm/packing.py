"""Packing token sequences with balanced attention cost.

Attention costs a document of n tokens about LINEAR * n + QUADRATIC * n * n. Documents are
placed in descending order of cost, each into the sequence that costs least so far and has
room left; what does not fit goes on in the next such sequence. There are just as many
sequences as the tokens need, so all but the last few tokens' worth are full.

Each task packs the documents it reads, a bounded number of tokens at a time. Nothing is
shuffled, and a task that is run again gives the same sequences.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedstats.sources.tables import load

MAX_TOKENS = 1024
LINEAR = 1.0
QUADRATIC = 1.0 / 1024
# Tokens packed together; fewer than MAX_TOKENS places of them stay empty.
BLOCK_TOKENS = 1 << 21
SEPARATOR = 0
VOCABULARY = "byte_bpe_50k.tiktoken"
# How the vocabulary splits a text before merging: contractions, letters, digits, other signs
# and white space.
SPLIT = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""
END_OF_TEXT = "<|endoftext|>"

PIECES = (
    "doc_id long, start long, length long, token_ids binary, doc_tokens long,"
    " sequence_id long, offset long"
)


def load_tokenizer(folder: str) -> tiktoken.Encoding:
    """The 50k byte-level vocabulary; its end-of-text mark in a text is one token."""
    with open(os.path.join(folder, VOCABULARY), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(VOCABULARY, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})


def pack(lengths: list[int], max_tokens: int = MAX_TOKENS) -> Iterator[tuple[int, int, int, int, int]]:
    """Place documents of the given lengths: (document, start, length, sequence, offset)."""
    # (cost so far, sequence, tokens in it)
    open_sequences = [(0.0, s, 0) for s in range(-(-sum(lengths) // max_tokens))]
    for doc in sorted(range(len(lengths)), key=lambda d: (-lengths[d], d)):
        start = 0
        while start < lengths[doc]:
            cost, sequence, used = heapq.heappop(open_sequences)
            taken = min(lengths[doc] - start, max_tokens - used)
            yield doc, start, taken, sequence, used
            start += taken
            used += taken
            if used < max_tokens:
                heapq.heappush(open_sequences, (cost + LINEAR * taken + QUADRATIC * taken * taken, sequence, used))


def pack_documents(
    docs: DataFrame,
    tokenizer_dir: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    max_tokens: int = MAX_TOKENS,
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """One row per piece of a document, with its token ids and its place in a sequence.

    token_ids holds unsigned 32-bit little-endian ids; every document ends with a separator,
    also an empty or null one. start counts the document's tokens before the piece, doc_tokens
    all of them. Pieces of a sequence lie one after another from offset 0.
    """

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = load_tokenizer(tokenizer_dir).encode_to_numpy
        first_sequence = TaskContext.get().partitionId() << 40
        schema = pa.schema(
            [(name, pa.binary() if name == "token_ids" else pa.int64()) for name in
             ("doc_id", "start", "length", "token_ids", "doc_tokens", "sequence_id", "offset")]
        )
        ids: list = []
        texts: list = []
        waiting = 0

        def packed() -> pa.RecordBatch:
            placed = list(pack([len(t) for t in texts], max_tokens))
            columns = [
                [ids[d] for d, *_ in placed],
                [start for _, start, *_ in placed],
                [length for _, _, length, *_ in placed],
                [texts[d][start:start + length].tobytes() for d, start, length, *_ in placed],
                [len(texts[d]) for d, *_ in placed],
                [first_sequence + sequence for *_, sequence, _ in placed],
                [offset for *_, offset in placed],
            ]
            return pa.RecordBatch.from_arrays(
                [pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema
            )

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                tokens = encode(text.as_py() or "", allowed_special="all")
                ids.append(doc_id)
                texts.append(np.append(tokens, SEPARATOR).astype("<u4"))
                waiting += len(tokens) + 1
                if waiting >= block_tokens:
                    yield packed()
                    first_sequence += -(-waiting // max_tokens)
                    ids, texts, waiting = [], [], 0
        if texts:
            yield packed()

    return docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(pieces, PIECES)


def packed_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every piece of every document in its sequence, with a checksum of its token ids."""
    pieces = pack_documents(load(spark, tables_dir, "documents"), os.environ["TOKENIZER_DIR"])
    return pieces.select(
        "doc_id",
        "start",
        "length",
        F.crc32("token_ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )
