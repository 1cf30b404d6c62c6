"""Post text: entity spans and the tokenizer, as native column expressions.

The tokenizer is a sequential fold over the spans (``aggregate``), because each span cuts
the text left by the previous one. Everything runs in the JVM; no Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Entity lists in the order their spans are gathered.
ENTITY_LISTS = ("hashtags", "media", "urls", "user_mentions")

# Whitespace as Java's \s sees it once line feeds are gone: space, tab, VT, FF, CR.
_EDGE_WS = " \t\x0b\x0c\r"
# Characters Java's String.trim removes: every code point up to U+0020.
_TRIM = "".join(chr(i) for i in range(0x21))
# A word: ASCII letters, digits and '_', with apostrophes allowed between them.
WORD_PATTERN = "(\\w[\\w']*\\w|\\w)"
# The ellipsis the feed appends to cut texts; never a token.
ELLIPSIS = "…"


def let(value: Column, body) -> Column:
    """Bind ``value`` once and evaluate ``body(value)``, keeping the expression tree small."""
    return F.get(F.transform(F.array(value), body), 0)


def entity_spans(entities: Column) -> Column:
    """``array<array<bigint>>`` of entity indices: hashtags, media, urls, mentions.

    Null lists add nothing; symbols are ignored; indices are kept exactly as given.
    """
    parts = [
        F.coalesce(F.transform(entities[name], lambda e: e["indices"]), F.array())
        for name in ENTITY_LISTS
    ]
    return F.concat(*parts)


def clean_text(text: Column) -> Column:
    """Replace each code point above U+FFFF and each line feed by one space."""
    return F.regexp_replace(text, "[\\x{10000}-\\x{10FFFF}]|\\n", " ")


def _ordered_spans(spans: Column) -> Column:
    """Spans as ``struct(start, end)`` sorted by descending start, ties in list order."""
    keyed = F.transform(
        spans,
        lambda s, i: F.struct(
            (-F.get(s, 0)).alias("neg_start"),
            i.alias("ordinal"),
            F.get(s, 0).alias("start"),
            F.get(s, 1).alias("end"),
        ),
    )
    return F.array_sort(keyed)


def _cut(acc: Column, span: Column) -> Column:
    """Apply one span to the accumulator ``struct(text, tokens)``."""
    text = acc["text"]
    tokens = acc["tokens"]
    n = F.length(text)
    slide = F.greatest(span["end"] - n, F.lit(0))
    s1 = span["start"] - slide
    e1 = span["end"] - slide
    valid = s1.isNotNull() & e1.isNotNull() & (s1 >= 0) & (e1 >= s1)
    word = F.substring(text, s1 + 1, e1 - s1)
    lead = F.length(word) - F.length(F.ltrim(word, F.lit(_EDGE_WS)))
    trail = F.length(word) - F.length(F.rtrim(word, F.lit(_EDGE_WS)))
    shift = F.when(lead > 0, lead).when(trail > 0, -trail).otherwise(F.lit(0))
    placed = F.struct(valid.alias("valid"), (s1 + shift).alias("s2"), (e1 + shift).alias("e2"), n.alias("n"))

    def emitted(q):
        s2, e2, n = q["s2"], q["e2"], q["n"]
        ok = F.coalesce(q["valid"], F.lit(False)) & (s2 >= 0) & (e2 <= n)
        token = F.trim(F.substring(text, s2 + 1, e2 - s2), F.lit(_TRIM))
        rest = F.concat(F.substring(text, 1, s2), F.substring(text, e2 + 1, n))
        return F.when(
            ok, F.struct(rest.alias("text"), F.concat(tokens, F.array(token)).alias("tokens"))
        ).otherwise(acc)

    return let(placed, emitted)


def tokenize(text: Column, spans: Column) -> Column:
    """Tokens of one post: entities cut whole by their repaired spans, then ASCII words.

    Entities come first in the order they are cut (right to left), then the words of the
    remaining text from left to right. Empty tokens and the ellipsis are dropped; case and
    repeats are kept. A span still out of range after repair is skipped.
    """
    start = F.struct(
        clean_text(text).alias("text"), F.array().cast("array<string>").alias("tokens")
    )

    def finish(acc: Column) -> Column:
        words = F.regexp_extract_all(acc["text"], F.lit(WORD_PATTERN), 1)
        every = F.concat(acc["tokens"], words)
        return F.filter(every, lambda t: (F.length(t) > 0) & (t != F.lit(ELLIPSIS)))

    kept = F.aggregate(_ordered_spans(F.coalesce(spans, F.array())), start, _cut, finish)
    return F.when(text.isNull() | (F.length(text) == 0), F.array().cast("array<string>")).otherwise(kept)
