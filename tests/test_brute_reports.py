"""Token-based jobs against the same results computed in plain Python from the raw rows."""

import os
from collections import Counter

import pyarrow.parquet as pq
import pytest

from feedstats import jobs
from tests import brute


@pytest.fixture(scope="module")
def python_posts(small_dir):
    """(id, author, lang, tokens) of well-formed posts, retweets resolved to their original."""
    rows = pq.read_table(os.path.join(small_dir, "posts.parquet"),
                         columns=["id", "text", "created_at", "user", "lang", "entities", "retweeted_status"]).to_pylist()
    out = []
    for r in rows:
        if r["text"] is None or r["created_at"] is None:
            continue
        rt = r["retweeted_status"]
        text = rt["text"] if rt else r["text"]
        ent = (rt["entities"] if rt else r["entities"]) or {}
        spans = [e["indices"] for name in ("hashtags", "media", "urls", "user_mentions") for e in (ent.get(name) or [])]
        out.append((r["id"], (r["user"] or {}).get("screen_name"), r["lang"], brute.tokenize(text, spans)))
    return out


def test_word_and_hashtag_counts(spark, small_dir, python_posts):
    words = Counter(t for _, _, _, toks in python_posts for t in toks)
    assert {r.word: r["count"] for r in jobs.word_counts(spark, small_dir).collect()} == dict(words)
    tags = {w: n for w, n in words.items() if w.startswith("#")}
    assert {r.word: r["count"] for r in jobs.hashtag_counts(spark, small_dir).collect()} == tags
    top = sorted(words.items(), key=lambda kv: (-kv[1], kv[0]))[:20]
    got = [(r.rank, r.word, r["count"]) for r in jobs.top_words(spark, small_dir).orderBy("rank").collect()]
    assert got == [(i + 1, w, n) for i, (w, n) in enumerate(top)]


def test_words_by_author(spark, small_dir, python_posts):
    pairs = Counter((t, a) for _, a, _, toks in python_posts for t in toks)
    totals = Counter(t for _, _, _, toks in python_posts for t in toks)
    got = {(r.word, r.screen_name): (r["count"], r.total) for r in jobs.words_by_author(spark, small_dir).collect()}
    assert got == {(w, a): (n, totals[w]) for (w, a), n in pairs.items()}


def _matches(tokens, phrases):
    terms = {(t[1:] if t[:1] in "#@" else t).lower() for t in tokens}
    return next((p for p in phrases if all(w in terms for w in p.split())), None)


def test_phrase_matches_and_search(spark, small_dir, python_posts):
    phrases = list(jobs.TRACKED_PHRASES)
    want = sorted((i, a, _matches(toks, phrases)) for i, a, _, toks in python_posts if _matches(toks, phrases))
    got = sorted((r.id, r.screen_name, r.phrase) for r in jobs.match_terms(spark, small_dir).collect())
    assert got == want
    ids = sorted({i for i, _, _, toks in python_posts if _matches(toks, [jobs.SEARCH_PHRASE])}, reverse=True)[:250]
    got = [(r.id, r.page, r.position) for r in jobs.search_posts(spark, small_dir).orderBy(jobs.F.col("id").desc()).collect()]
    assert got == [(i, n // 100, n % 100) for n, i in enumerate(ids)]
