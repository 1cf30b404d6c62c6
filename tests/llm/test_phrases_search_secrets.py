"""Phrase mining, ranked search and the secret scan against plain-Python versions.

All texts, keys and passwords are made up for these tests.
"""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from feedstats.llm import lexical_search, phrase_mining, secret_scan

DOC = "doc_id long, text string, lang string, count long, window string, item_id long, spans string"


def documents(spark, texts, langs=("en", "fr", None)):
    """Rows with the given texts and extra columns named like the operators' own."""
    return spark.createDataFrame([(i, t, langs[i % len(langs)], 1, "w", 2, "s") for i, t in enumerate(texts)], DOC)


def prose(seed, docs, words=9):
    rng = random.Random(seed)
    vocabulary = ["New", "york", "city", "of", "the", "été", " x", "a\x01b", "state's", "42"][:words]
    texts = [None, "", " \t", "...", "new york", "New York city of the state's " * 3000]
    for _ in range(docs):
        parts = []
        for _ in range(rng.randrange(40)):
            parts.append(rng.choice(vocabulary) if rng.random() < 0.6 else "new york city")
            parts.append(rng.choice([" ", " ", "  ", "\t", ", ", "\n", ".\x0b"]))
        texts.append("".join(parts))
    return texts + texts[-3:]


# -- phrases -----------------------------------------------------------------------------------

def mined(texts, langs, least, top):
    counts, sizes = defaultdict(Counter), Counter()
    for i, text in enumerate(texts):
        lang = langs[i % len(langs)] or "und"
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\n-\r]", lowered):
            words = re.findall(r"[^ \t]+", piece)
            sizes[lang] += len(words)
            for n in range(1, 6):
                counts[lang].update(tuple(words[j : j + n]) for j in range(len(words) - n + 1))
    rows = []
    for lang, f in counts.items():
        found = []
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        for p, a in candidates.items():
            longer = (q for q in candidates if len(q) > len(p) and any(q[j : j + len(p)] == p for j in range(len(q))))
            if any(100 * candidates[q] >= 100 * a for q in longer):
                continue
            n = sizes[lang]
            score, _, l, r = min((1000 * a * n // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            found.append((-score, -a, " ".join(p).encode(), l, r, n))
        for rank, (score, a, phrase, l, r, n) in enumerate(sorted(found)[:top], 1):
            rows.append((lang, rank, phrase.decode(), -a, l, r, n, -score))
    return sorted(rows)


@pytest.mark.parametrize("least, top, counted", [(5, 40, 50), (30, 2000, 400_000)])
def test_phrases(spark, monkeypatch, least, top, counted):
    monkeypatch.setattr(phrase_mining, "COUNTED_WINDOWS", counted)
    texts = prose(1, 300)
    got = phrase_mining.mine_phrases(documents(spark, texts).repartition(5), least_count=least, top=top).collect()
    want = mined(texts, ("en", "fr", None), least, top)
    assert sorted(map(tuple, got)) == want and len(want) > 30


def test_texts_are_split_into_words_once(spark, monkeypatch):
    # Ranges by Spark would read and split all texts once more, to draw their ends from.
    monkeypatch.setattr(phrase_mining, "SAMPLED_DOCUMENTS", 1)
    split = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            split.add(batch.num_rows)
            yield batch

    rows = [(i, "new york city " * 20, "en") for i in range(3000)]
    texts = spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(3)
    found = phrase_mining.frequent_phrases(texts.mapInArrow(counted, texts.schema)).filter("phrase = 'new york'")
    read = split.value
    assert [row["count"] for row in found.collect()] == [60_000]
    assert split.value - read == 3000


def test_phrases_of_languages_with_odd_names(spark):
    langs = ["en", "en us", "en\nus", "", "100%+", "é", None]
    rows = [(lang, "to be or " * 40) for lang in langs]
    found = phrase_mining.frequent_phrases(spark.createDataFrame(rows, "lang string, text string"), least_count=40)
    got = {(row.lang, row.phrase): row["count"] for row in found.filter("words in (0, 3)").collect()}
    names = [lang if lang is not None else "und" for lang in langs]
    assert got == {(n, p): c for n in names for p, c in (("", 120), ("to be or", 40))}


def test_phrases_over_the_ends_of_ranges_and_batches():
    """The counts of a stream cut anywhere add up to those of the whole."""
    import pyarrow as pa

    rng = random.Random(4)
    windows = sorted((rng.choice("ab"), " ".join(rng.choice("xyz") for _ in range(5)), rng.randrange(1, 4)) for _ in range(400))
    want = Counter()
    for lang, window, count in windows:
        for n in range(6):
            want[lang, n, " ".join(window.split(" ")[:n])] += count
    got = Counter()
    for begin, end in ((0, 1), (1, 130), (130, 131), (131, 400)):
        rows = windows[begin:end]
        batches = [
            pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows[i : i + 7])], ["lang", "window", "count"])
            for i in range(0, len(rows), 7)
        ]
        for batch in phrase_mining._phrase_counts(50)(iter(batches)):
            for lang, n, phrase, count in zip(*(c.to_pylist() for c in batch.columns)):
                got[lang, n, phrase] += count
    frequent = {key: count for key, count in want.items() if count >= 50}
    assert {key: count for key, count in got.items() if count >= 50} == frequent and len(got) < len(want)


# -- search ------------------------------------------------------------------------------------

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def ranked(texts, items, top):
    def terms(text):
        return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]

    docs = {i: Counter(terms(t)) for i, t in enumerate(texts)}
    N, L = sum(1 for c in docs.values() if c), sum(c.total() for c in docs.values())
    holding = Counter(t for c in docs.values() for t in c)
    rows = []
    for item, text in items:
        scores = []
        for i, counts in docs.items():
            score = 0
            for t in terms(text):
                if counts[t]:
                    m = 100 - 25 + 25 * counts.total() * N // L
                    weight = math.floor(1000 * math.log((2 * N + 2) / (2 * holding[t] + 1)))
                    score += weight * (1_000_000_000 * counts[t] // (1000 * counts[t] + 12 * m))
            if score > 0:
                scores.append((-score, i))
        rows += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:top], 1)]
    return sorted(rows)


@pytest.mark.parametrize("shard, query_words", [(8192, 1_000_000), (40, 100)])
def test_search(spark, monkeypatch, shard, query_words):
    rng = random.Random(2)
    vocabulary = [f"w{int(rng.paretovariate(0.6))}" for _ in range(4000)] + ["Été", "ÉTÉ", "x_y", "9"]
    texts = [" ".join(rng.choice(vocabulary) for _ in range(rng.randrange(1, 80))) for _ in range(700)]
    texts += [None, "", "!!", "rare", "rare", "w1 " * 20_000, *texts[:30]]
    items = [(i, " ".join(rng.choice(vocabulary) for _ in range(12))) for i in range(25)]
    items += [(100, None), (101, ""), (102, "absent"), (103, "Rare rare été")]
    monkeypatch.setattr(lexical_search, "SHARD_DOCS", shard)
    asked = spark.createDataFrame(items, "item_id long, text string")
    found = lexical_search.search_documents(documents(spark, texts).coalesce(2), asked, top=7, query_words=query_words)
    assert sorted(map(tuple, found.collect())) == ranked(texts, items, 7)


def test_hopeless_blocks_stay_compressed(monkeypatch):
    rng = np.random.default_rng(5)
    docs = 6000
    rare = np.sort(rng.choice(docs, 300, replace=False))
    common = np.arange(docs)
    values = {"rare": rng.integers(500, 1000, 300), "common": np.where(common < 64, 90, rng.integers(1, 9, docs))}
    lists = [(50, lexical_search.Postings(rare, values["rare"])), (1, lexical_search.Postings(common, values["common"]))]
    want = np.zeros(docs, np.int64)
    want[rare] += 50 * values["rare"]
    want += values["common"]
    read = []
    whole = lexical_search.Postings.decompressed
    monkeypatch.setattr(
        lexical_search.Postings, "decompressed", lambda self, blocks: read.append(blocks) or whole(self, blocks)
    )
    scores = np.zeros(docs, np.int64)
    least = int(np.sort(want)[-20])
    good = lexical_search._add_best(lists, scores, least, 20)
    assert {(d, scores[d]) for d in good if scores[d] >= least} == {(d, s) for d, s in enumerate(want) if s >= least}
    assert read[0] == slice(None) and len(read) == 2 and len(read[1]) < 30  # of 94 blocks


# -- secrets -----------------------------------------------------------------------------------

FORMS = {
    "assign": (re.compile(r"""(?:(?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A), 1, 12),
    "access": (re.compile("AKIA[A-Z0-9]+"), 0, 18),
    "hex": (re.compile("[0-9a-f]+"), 0, 16),
}


def known_forms(text):
    return sorted(
        (m.start(), kind, m.end())
        for kind, (_, (pattern, group, least)) in enumerate(FORMS.items())
        for m in pattern.finditer(text or "")
        if len(m[group]) >= least
    )


def entropy(text):
    return -sum(c / len(text) * math.log2(c / len(text)) for c in Counter(text).values())


def random_part(text):
    bits = next(bits for characters, bits in secret_scan.CLASSES if re.fullmatch(characters, text))
    hot = [i for i in range(len(text) - 19) if entropy(text[i : i + 20]) >= bits - 1e-6]
    return (hot[0], hot[-1] + 20) if hot else None


def scanned(spark, texts):
    return {r.doc_id: [tuple(s) for s in r.spans] for r in secret_scan.find_secrets(documents(spark, texts)).collect()}


def test_known_forms_of_secrets(spark):
    rng = random.Random(6)
    parts = ["password", "PassWord", "api_key", "apikey", "token", "secret", " ", "  ", ":", "=", '"', "'", "AKIA", "x", "é", "😀", "\n"]
    parts += ["AKIA" + "Q7" * 8, "0123456789abcdef", "abc123" * 4, "a.b-c_d+e/f=gh", "short"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(30))) for _ in range(400)]
    texts += [None, "", "token=token=abcdefghijklmn", "password:secret:abcdefghijklmnop", "token = x " * 900, "0123456789abcdef\n" * 1500]
    got = scanned(spark, texts)
    for i, text in enumerate(texts):
        assert [s for s in got[i] if s[1] < 3] == known_forms(text), text


def test_random_strings(spark):
    rng = random.Random(7)
    classes = ["0123456789abcdef", "ABCDEFabcdef0123456789", "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/"]
    strings = ["".join(rng.choice(rng.choice(classes)) for _ in range(rng.choice([19, 20, 25, 40, 300]))) for _ in range(80)]
    strings += ["getElementsByClassName2", "a" * 30 + "1", "donaudampfschifffahrtsgesellschaft", "1" * 40, "x1" * 20 + strings[4] + "_1" * 20]
    got = scanned(spark, [f"é {s}," for s in strings])
    found = 0
    for i, text in enumerate(strings):
        mixed = re.search("[0-9]", text) and re.search("[A-Za-z]", text)
        part = random_part(text) if len(text) >= 20 and mixed else None
        assert [(s[0] - 2, s[2] - 2) for s in got[i] if s[1] == 3] == ([part] if part else []), text
        found += bool(part)
    assert 40 < found < 80


def test_harmless_strings_are_no_random_ones(spark):
    digest = hashlib.sha1(b"made up").hexdigest()
    texts = [
        f"sha1: {digest}", f"commit {digest}", "id 123e4567-e89b-42d3-a456-426614174000.",
        f"see https://example.org/{digest}/x", "src='data:image/png;base64,iVBORw0KGgoAAAANSUhEUgAAAAUAAAAFCAYAAACNbyblAAAAHElEQVQI12P4'", f"key {digest}",
    ]
    got = scanned(spark, texts)
    assert [sum(s[1] == 3 for s in got[i]) for i in range(6)] == [0, 0, 0, 0, 0, 1]


def test_nothing_in_empty_tables(spark):
    empty = documents(spark, []).limit(0)
    assert phrase_mining.mine_phrases(empty).count() == 0
    assert lexical_search.search_documents(empty, empty.select("item_id", "text")).count() == 0
    some = spark.createDataFrame([(1, "words")], "item_id long, text string")
    assert lexical_search.search_documents(empty, some).count() == 0
    assert secret_scan.find_secrets(empty).count() == 0
