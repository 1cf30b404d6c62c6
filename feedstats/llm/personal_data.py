r"""Personal data by expanding anchors.

One pass of an Aho-Corasick automaton over a text finds anchors: at-signs, plus signs, digits,
URL schemes and the cue words of identifiers. At each anchor a small parser expands to the
boundaries of the value and checks it:

- email: ``name@host.domain``
- ip: four numbers up to 255, joined by dots
- card: 14 to 19 digits with single spaces or hyphens between, whose Luhn sum is right
- phone: a plus sign and 10 to 15 digits with spaces, dots, hyphens and brackets between
- login: the ``user:password`` part of a URL
- account: a code of six or more letters, digits and hyphens, four of them digits, after a
  cue word such as "account" or "token"
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedstats.sources.tables import load

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "login", "account")
CUES = ("account", "iban", "passport", "password", "secret", "ssn", "token", "api_key")

DIGITS = frozenset("0123456789")
MAILBOX = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
MAIL_HOST = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
INTEGER = re.compile("[0-9]+")
NUMBER = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
LOGIN = re.compile(r"[^\s/?#@:\"'<>]+:[^\s/?#@\"'<>]+(?=@)")
ACCOUNT = re.compile(r"(?:[ _-]?(?:no|nr|number|id|key))?[.: =#\t]{1,5}[\"']?([A-Za-z0-9-]{6,})")

SPANS = "array<struct<kind: string, start: int, end: int>>"


def _anchors() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for sign in "@+":
        automaton.add_word(sign, sign)
    for digit in DIGITS:
        automaton.add_word(digit, "digit")
    automaton.add_word("://", "scheme")
    for cue in CUES:
        for spelling in (cue, cue.upper(), cue.capitalize()):
            automaton.add_word(spelling, "cue")
    automaton.make_automaton()
    return automaton


def _luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _up_to_255(number: str) -> bool:
    digits = number.lstrip("0")
    return len(digits) <= 3 and int(digits or 0) <= 255


def find_spans(text: str, anchors: ahocorasick.Automaton) -> list[tuple[int, int, int]]:
    """(start, kind, end) of all personal data in a text, sorted; kind is an index of KINDS.

    Values of one kind never overlap; one that fails its check is passed over as a whole.
    """
    found = []
    done = dict.fromkeys(KINDS, 0)  # where the last value of each kind ended, valid or not

    def add(kind: str, start: int, end: int, valid: bool) -> None:
        done[kind] = end
        if valid:
            found.append((start, KINDS.index(kind), end))

    for at, anchor in anchors.iter(text):
        if anchor == "digit":
            if at >= done["card"] and (m := NUMBER.match(text, at)):
                digits = re.sub("[ -]", "", m[0])
                add("card", at, m.end(), 14 <= len(digits) <= 19 and _luhn(digits))
            if at >= done["ip"]:
                if m := IP.match(text, at):
                    add("ip", at, m.end(), all(_up_to_255(p) for p in m[0].split(".")))
                else:  # the number is no part of an address that starts further on
                    done["ip"] = INTEGER.match(text, at).end()
        elif anchor == "@":
            start = at
            while start > done["email"] and text[start - 1] in MAILBOX:
                start -= 1
            if start < at and (m := MAIL_HOST.match(text, at + 1)):
                add("email", start, m.end(), True)
        elif anchor == "+":
            if at >= done["phone"] and (m := PHONE.match(text, at)):
                add("phone", at, m.end(), 10 <= sum(c in DIGITS for c in m[0]) <= 15)
        elif anchor == "scheme":
            if m := LOGIN.match(text, at + 1):
                add("login", at + 1, m.end(), True)
        elif at >= done["account"] and (m := ACCOUNT.match(text, at + 1)):
            add("account", m.start(1), m.end(1), sum(c in DIGITS for c in m[1]) >= 4)
    return sorted(found)


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, spans (kind, start, end in code points, end exclusive).

    Spans are sorted by start, then by kind in the order of KINDS. A null text is empty.
    """

    def spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors = _anchors()
        row = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
        for batch in batches:
            found = [
                [{"kind": KINDS[kind], "start": start, "end": end} for start, kind, end in find_spans(text.as_py() or "", anchors)]
                for text in batch.column(1)
            ]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(row))], ["doc_id", "spans"])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col)).mapInArrow(
        spans, f"doc_id long, spans {SPANS}"
    )


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and positions of the personal data in every document."""
    found = find_personal_data(load(spark, tables_dir, "documents"))

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(*kinds):
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    return found.select(
        "doc_id",
        *[F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS],
        F.sha2(joined(of(*BASE_KINDS)), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"),
    )
