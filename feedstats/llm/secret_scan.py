r"""Secrets in texts: known forms, and strings too random to be words.

Known forms are assignments such as ``password = ...``, access keys and long hexadecimal strings.

Beyond these, every long string of letters, digits and ``+/_=-`` is a candidate. A window slides
over it, whose Shannon entropy follows from how often each character occurs in it; the counts
change by one character in and one out at each step. What counts as random depends on the
candidate's character class: hexadecimal strings have fewer characters to choose from. Strings on
the allow-list, such as UUIDs, announced checksums and links, are passed over.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedstats.functions.text import let
from feedstats.llm.common import text_or_empty
from feedstats.sources.tables import load

# kind: pattern, the group whose length counts, and its least length.
FORMS = {
    "assign": (r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", 1, 12),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]{16,}", 0, 16),
}
RANDOM = "random"
KINDS = (*FORMS, RANDOM)

WINDOW = 20
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
# Character class of a whole candidate, and the entropy in bits from which a window is random.
CLASSES = ((r"[0-9A-Fa-f]+", 3.0), (r"[0-9A-Za-z]+", 3.8), (r"[0-9A-Za-z+/_=-]+", 3.9))
# Every random string of use as a secret has digits and letters.
MIXED = r"[0-9].*[A-Za-z]|[A-Za-z].*[0-9]"
ALLOWED = (
    r"\b[0-9A-Fa-f]{8}(?:-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}\b",
    r"(?i:\b(?:md5|sha-?(?:1|224|256|384|512)|checksum|commit)[ :=-]{1,3}[0-9a-z+/=]+)",
    r"(?i:\b(?:https?|ftp)://[^\s\"'<>]+)",
    r"(?i:;base64,[0-9a-z+/=]+)",
)
ALPHABET = "0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ+/_=-"
# Sums of c * log2(c) over the characters of a window are kept in millionths.
UNIT = 1_000_000
PLACES_AT_A_TIME = 256


def _running_totals(lengths: Column) -> Column:
    """The sum up to and including each element; long arrays are added up in parts."""

    def summed(values: Column) -> Column:
        return F.aggregate(
            values, F.array().cast("array<long>"), lambda sums, v: F.array_append(sums, F.coalesce(F.try_element_at(sums, F.lit(-1)), F.lit(0)) + v)
        )

    def joined(parts: Column) -> Column:
        ends = summed(F.transform(parts, lambda p: F.element_at(p, -1)))
        return let(ends, lambda e: F.flatten(F.transform(parts, lambda p, i: F.transform(p, lambda v: v + F.when(i == 0, F.lit(0)).otherwise(F.get(e, i - 1))))))

    begins = F.sequence(F.lit(1), F.size(lengths), F.lit(PLACES_AT_A_TIME))
    parts = F.transform(begins, lambda b: summed(F.slice(lengths, b, PLACES_AT_A_TIME)))
    return F.when(F.size(lengths) == 0, F.array().cast("array<long>")).otherwise(let(parts, joined))


def _matches(text: Column, pattern: str, group: int) -> Column:
    """start, end, value of every match, in code points; value is one group of the pattern.

    The places follow from the lengths of the matches and of the texts between them.
    """

    def placed(parts: Column) -> Column:
        whole = F.transform(parts["whole"], lambda m: F.length(m).cast("long"))
        steps = F.zip_with(F.slice(parts["between"], 1, F.size(parts["whole"])), whole, lambda b, m: F.length(b) + m)
        return F.zip_with(
            F.zip_with(_running_totals(steps), whole, lambda end, m: F.struct((end - m).alias("start"), end.alias("end"))),
            parts["value"],
            lambda place, value: F.struct(place["start"].alias("start"), place["end"].alias("end"), value.alias("value")),
        )

    parts = F.struct(
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("whole"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"),
        F.split(text, pattern, -1).alias("between"),
    )
    none = F.array().cast("array<struct<start: bigint, end: bigint, value: string>>")
    return F.when(text.rlike(pattern), let(parts, placed)).otherwise(none)


def _random_stretch(value: Column) -> Column:
    """start and end, within a candidate, of the part whose windows are random; nulls if there is none."""
    share = F.array(*[F.lit(round(UNIT * c * math.log2(c)) if c else 0) for c in range(WINDOW + 2)])
    limit = F.lit(None).cast("long")
    for characters, bits in reversed(CLASSES):
        most = int((math.log2(WINDOW) - bits) * WINDOW * UNIT)
        limit = F.when(value.rlike(f"^(?:{characters})$"), F.lit(most)).otherwise(limit)

    def slide(characters: Column) -> Column:
        def changed(state: Column, number: Column, by: int) -> Column:
            """The window with one character more or less."""
            count = F.get(state["counts"], number)
            return F.struct(
                F.transform(state["counts"], lambda c, i: F.when(i == number, c + by).otherwise(c)).alias("counts"),
                (state["sum"] + F.get(share, count + by) - F.get(share, count)).alias("sum"),
            )

        def step(state: Column, at: Column) -> Column:
            shrunk = F.when(at < WINDOW, state["window"]).otherwise(changed(state["window"], F.get(characters, at - WINDOW), -1))
            grown = let(shrunk, lambda window: changed(window, F.get(characters, at), 1))

            def noted(window: Column) -> Column:
                random = (at >= WINDOW - 1) & (window["sum"] <= state["limit"])
                return F.struct(
                    window.alias("window"),
                    state["limit"].alias("limit"),
                    F.when(random & state["start"].isNull(), at - WINDOW + 1).otherwise(state["start"]).alias("start"),
                    F.when(random, at + 1).otherwise(state["end"]).alias("end"),
                )

            return let(grown, noted)

        nowhere = F.lit(None).cast("int")
        empty = F.struct(F.array_repeat(F.lit(0), len(ALPHABET)).alias("counts"), F.lit(0).cast("long").alias("sum"))
        begin = F.struct(empty.alias("window"), limit.alias("limit"), nowhere.alias("start"), nowhere.alias("end"))
        return F.aggregate(
            F.sequence(F.lit(0), F.size(characters) - 1), begin, step, lambda end: F.struct(end["start"].alias("start"), end["end"].alias("end"))
        )

    numbers = F.transform(F.split(value, ""), lambda c: F.instr(F.lit(ALPHABET), c) - 1)
    return let(numbers, slide)


def _random_strings(text: Column, allowed: Sequence[str]) -> Column:
    """start and end of the random part of every candidate that is not on the allow-list."""
    candidates = F.filter(
        _matches(text, "|".join([*allowed, f"({CANDIDATE})"]), 1), lambda m: (m["value"] != "") & m["value"].rlike(MIXED)
    )

    def within(match: Column) -> Column:
        return let(
            _random_stretch(match["value"]),
            lambda s: F.struct((match["start"] + s["start"]).alias("start"), (match["start"] + s["end"]).alias("end")),
        )

    return F.filter(F.transform(candidates, within), lambda s: s["start"].isNotNull())


def find_secrets(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", allowed: Sequence[str] = ALLOWED
) -> DataFrame:
    """One row per document: doc_id, spans (start, kind as an index of KINDS, end in code points, exclusive).

    Spans are sorted by start, then by kind. Those of one kind never overlap; one that is too short is
    passed over as a whole. ``allowed`` are patterns, without capturing groups, of strings that count
    as harmless however random they look; known forms are reported all the same. A null text is
    empty.
    """
    text = F.col("text")

    def of_kind(kind: str, spans: Column) -> Column:
        number = F.lit(KINDS.index(kind))
        return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), number.alias("kind"), s["end"].alias("end")))

    def known(pattern: str, group: int, least: int) -> Column:
        return F.filter(_matches(text, pattern, group), lambda m: F.length(m["value"]) >= least)

    spans = [of_kind(kind, known(*form)) for kind, form in FORMS.items()]
    spans.append(of_kind(RANDOM, _random_strings(text, allowed)))
    rows = docs.select(F.col(id_col).alias("doc_id"), text_or_empty(text_col).alias("text"))
    return rows.select("doc_id", F.array_sort(F.concat(*spans)).alias("spans"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and positions of the secrets in every document."""
    found = find_secrets(load(spark, tables_dir, "documents"))
    names = F.array(*[F.lit(kind) for kind in KINDS])

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")

    def count(number: int) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == number)).cast("long")

    return found.select(
        "doc_id",
        *[count(KINDS.index(kind)).alias(f"n_{kind}") for kind in FORMS],
        F.sha2(joined(F.filter("spans", lambda s: s["kind"] < len(FORMS))), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"),
    )
