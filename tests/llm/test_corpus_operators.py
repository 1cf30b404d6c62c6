"""Corpus operators against plain-Python versions, on small rows with odd ones among them.

All texts, addresses and numbers are made up for these tests.
"""

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from feedstats.llm import (
    block_naming,
    chat_format,
    common,
    language_id,
    line_chunks,
    packing,
    permutation_index,
    personal_data,
    shingle_join,
    source_mixing,
    url_filter,
)
from feedstats.llm.components import connected_components

WORDS = ["alpha", "beta", "gamma", "delta", "été", "Ωmega", "x", "42", "Tau", "pi"]
DOC = "doc_id long, text string, source string, lang string, key string, node long, size long"


def documents(spark, texts, sources=("s1", "s2", None)):
    """Rows with the given texts and extra columns named like the operators' own."""
    rows = [(i, t, sources[i % len(sources)], "en", "k", 1, 2) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOC)


def sample_texts(seed=3):
    rng = random.Random(seed)
    texts = [None, "", " \n\t", "one", "one  two", "One two", "a b c d", "a  b\nc d"]
    for _ in range(12):
        words = [rng.choice(WORDS) + str(rng.randrange(50)) for _ in range(rng.randrange(8, 60))]
        texts.append(" ".join(words))
        for _ in range(rng.randrange(4)):
            copy = list(words)
            for _ in range(rng.randrange(3)):
                copy[rng.randrange(len(copy))] = "changed"
            texts.append("\n".join(copy))
    return texts + ["word " * 30_000, texts[-1]]


def test_equal_texts(spark):
    texts = sample_texts()
    groups = defaultdict(list)
    for i, text in enumerate(texts):
        groups[re.sub(r"[ \t-\r]+", " ", text or "")].append(i)
    want = {
        (i, min(ids), len(ids), i == min(ids), hashlib.sha256(text.encode()).hexdigest())
        for text, ids in groups.items() for i in ids
    }
    for block in (7, block_naming.BLOCK_CHARS):
        got = block_naming.group_equal_texts(documents(spark, texts), block_chars=block).collect()
        assert set(map(tuple, got)) == want and len(got) == len(texts)
    kept = block_naming.drop_equal_texts(documents(spark, texts))
    assert {r.doc_id for r in kept.collect()} == {min(ids) for ids in groups.values()}


def test_equal_texts_of_repeated_and_null_ids(spark):
    rows = spark.createDataFrame([(1, "a"), (1, "a"), (None, "a"), (None, "b")], "doc_id long, text string")
    got = Counter((r.doc_id, r.keep_id, r.group_size, r.kept) for r in block_naming.group_equal_texts(rows).collect())
    assert got == {(1, 1, 3, True): 1, (1, 1, 3, False): 1, (None, 1, 3, False): 1, (None, None, 1, True): 1}


def test_only_texts_that_may_have_a_copy_are_cut_and_named(spark, monkeypatch):
    texts = [f"{i} " + "word " * 300 for i in range(20)] + ["twice " * 300] * 2
    named, seen = block_naming._named_blocks, []
    monkeypatch.setattr(block_naming, "_named_blocks", lambda t, n: seen.extend(r.id for r in t.collect()) or named(t, n))
    got = block_naming.group_equal_texts(documents(spark, texts)).collect()
    assert sorted(seen) == [20, 21]
    assert {r.doc_id: r.keep_id for r in got} == {i: min(i, 20) for i in range(22)}


def test_marked_rows(spark):
    numbers = [0, 1, 7, 8, 32767, 32768, (1 << 36) + 5, (3 << 36) + 40_000]
    numbered = spark.createDataFrame([(n,) for n in numbers], "row long")
    marked = common.marked_rows(numbered, numbered.filter("row in (0, 8, 32767, 68719476741)"), "among")
    assert {r.row for r in marked.filter("among").collect()} == {0, 8, 32767, (1 << 36) + 5}
    assert marked.count() == len(numbers)


def test_long_texts_reach_python_in_small_batches(spark):
    texts = common.written(spark.range(0, 12, 1, 1).selectExpr("repeat(cast(id % 10 as string), 1000000) text"), "texts")

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.num_rows])], ["rows"])

    assert max(r.rows for r in texts.mapInArrow(sizes, "rows long").collect()) <= 4


def test_equal_digests_do_not_make_texts_equal(spark, monkeypatch):
    texts = ["a" * 600 + "b", "a" * 600 + "c", "a" * 600, "d", "a" * 600 + "c"]
    monkeypatch.setattr(block_naming.F, "sha2", lambda text, bits: F.lit("same"))
    got = block_naming.group_equal_texts(documents(spark, texts)).collect()
    assert {r.doc_id: r.keep_id for r in got} == {0: 0, 1: 1, 2: 2, 3: 3, 4: 1}


@pytest.mark.parametrize("colliding", [True, False])
def test_copies_in_files_are_dropped(spark, tmp_path, monkeypatch, colliding):
    if colliding:
        monkeypatch.setattr(block_naming, "_hash", lambda block: F.length(block) * 0)
    long = " ".join(f"w{i}" for i in range(400))
    rows = [(3, long, 1, "x"), (2, long + " more", 2, "x"), (None, long, 3, "x"), (1, long, 4, None), (1, long, 4, None), (1, None, 5, "x"), (None, "own", 6, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row long, file string")
    docs.repartition(3).write.parquet(f"{tmp_path}/docs")
    stored = spark.read.parquet(f"{tmp_path}/docs")
    for read, from_files in ((stored, True), (stored, False), (docs, True)):
        exact = block_naming.drop_equal_texts(read, from_files=from_files)
        assert Counter(map(tuple, exact.collect())) == Counter([rows[1], rows[3], rows[5], rows[6]])
    near = shingle_join.keep_one_of_each_group(stored, 5, 80, from_files=True)
    assert Counter(map(tuple, near.collect())) == Counter([rows[3], rows[5], rows[6]])


def shingle_set(text, words):
    split = re.findall(r"[^ \t-\r]+", (text or "").translate({i: i + 32 for i in range(65, 91)}))
    return {tuple(split[i:i + words]) for i in range(max(1, len(split) - words + 1))} if split else set()


@pytest.mark.parametrize("words, percent", [(4, 85), (5, 80)])
def test_near_duplicates(spark, words, percent):
    texts = sample_texts()
    sets = [shingle_set(t, words) for t in texts]
    group = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    got = shingle_join.near_duplicates(documents(spark, texts), words=words, percent=percent).collect()
    assert sorted(map(tuple, got)) == [(i, len(s), group[i]) for i, s in enumerate(sets)]


def test_near_copies_of_repeated_and_null_ids(spark):
    first, second, third = (" ".join(f"{name}{i}" for i in range(60)) for name in "abc")
    rows = [(5, first), (7, first + " more"), (7, second), (None, third), (None, third + " more"), (None, second + " more"), (None, None), (3, first + " else")]
    kept = shingle_join.keep_one_of_each_group(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1), 5, 80)
    assert Counter(map(tuple, kept.collect())) == Counter([(3, first + " else"), (7, second), (None, third), (None, None)])


def test_keys_of_several_documents(spark):
    rows = [(1, 10), (2, 10), (2, 10), (3, 20), (4, 30), (4, 30), (5, -1), (6, -1)]
    shared = shingle_join._shared_keys(spark.createDataFrame(rows, "doc_id long, key long"))
    assert Counter((r.doc_id, r.key) for r in shared.collect()) == {(1, 10): 1, (2, 10): 2, (5, -1): 1, (6, -1): 1}
    # A window would bring all rows of a key to one task.
    assert "Window" not in shared._jdf.queryExecution().toString()


def test_of_keys_with_the_same_documents_one_is_kept(spark):
    nodes = spark.createDataFrame([(1, 1), (2, 2), (3, 3), (4, 1)], "doc_id long, node long")
    rows = [(key, d) for key in range(50) for d in (1, 2)] + [(60, 1), (60, 2), (60, 3), (70, 1), (70, 4), (80, 4), (80, 2)]
    told = shingle_join._telling_keys(spark.createDataFrame(rows, "key long, doc_id long"), nodes)
    assert sorted(map(tuple, told.collect())) == [(0, 1, 51), (0, 2, 51), (60, 1, 1), (60, 2, 1), (60, 3, 1)]


def test_near_copies_meet_once(spark, monkeypatch):
    # Under each of 60 keys, 20 nodes meet that no link has drawn together; one more pair shares a late key only.
    met = []
    meetings = shingle_join._meetings
    monkeypatch.setattr(shingle_join, "_meetings", lambda *args: met.append(shingle_join.written(meetings(*args), "met")) or met[-1])
    keys = [(key, node, 1) for key in range(60) for node in range(20)] + [(99, 19, 1), (99, 20, 1)]
    posted = spark.createDataFrame(keys, "key long, node long, keys long")
    labels = spark.createDataFrame([], "node long, component long")
    words = [f"0L as word{i}" for i in range(shingle_join.SKETCH)]
    sketches = spark.range(21).selectExpr("id as node", "100L as size", *words)
    elements = np.arange(100, dtype=np.uint64).tobytes()
    sets = spark.createDataFrame([(node, elements) for node in range(21)], "node long, elements binary")
    links = shingle_join._remaining_links(posted, labels, sketches, sets, 85).collect()
    pairs = {(a, b) for a in range(20) for b in range(a + 1, 20)} | {(19, 20)}
    assert {tuple(row) for row in links} == pairs
    assert sum(frame.count() for frame in met) == len(pairs)


def test_similar_sets_share_a_key():
    rng = np.random.default_rng(0)
    for _ in range(3000):
        size = int(rng.integers(1, 400))
        a = np.unique(rng.integers(0, 1 << 63, size, np.uint64) * np.uint64(2))
        changes = int(rng.integers(0, size // 6 + 1))
        dropped = int(rng.integers(0, changes + 1))
        b = np.unique(np.append(rng.permutation(a)[dropped:], rng.integers(0, 1 << 63, changes - dropped, np.uint64)))
        common = len(np.intersect1d(a, b))
        total = len(a) + len(b) - common
        bits = np.bitwise_count((shingle_join.sketch(a) ^ shingle_join.sketch(b)).view(np.uint64)).sum()
        assert bits <= total - common
        if len(b) and 100 * common >= 85 * total:
            assert len(np.intersect1d(shingle_join.segment_keys(a), shingle_join.segment_keys(b)))


def test_components_of_a_path(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(90, 99)], "a long, b long")
    got = {r.node: r.component for r in connected_components(links).collect()}
    assert got == {**dict.fromkeys(range(41), 0), 90: 90, 99: 90}


def test_mix_reaches_its_targets(spark):
    texts, sources = ["w " * (i % 90) for i in range(600)] + [None], ("a", "b", "b", "b", "b", "b", "c", None)
    rows = source_mixing.mixed_sizes(documents(spark, texts, sources)).collect()
    assert len(rows) == len(texts) and all(0 <= r.taken <= 3 * r.size for r in rows)
    taken, targets = Counter(), {}
    for r in rows:
        source = sources[r.doc_id % len(sources)]
        taken[source] += r.taken
        targets[source] = r.target
        assert r.target <= 3 * r.source_size + 1e-6
    assert sum(targets.values()) == pytest.approx(sum(r.size for r in rows))
    assert all(taken[source] == pytest.approx(target, rel=0.02) for source, target in targets.items())
    again = source_mixing.mixed_sizes(documents(spark, texts, sources)).collect()
    assert sorted(map(tuple, rows)) == sorted(map(tuple, again))


def test_packed_tokens_are_those_of_the_texts(spark):
    folder = os.environ["TOKENIZER_DIR"]
    texts = [t for t in sample_texts() if t is None or len(t) < 1000] + ["a long text " * 900]
    pieces = packing.pack_documents(documents(spark, texts).coalesce(1), folder).collect()
    tokenizer = packing.load_tokenizer(folder)
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p.doc_id].append(p)
        by_sequence[p.sequence_id].append((p.offset, p.length))
    for i, text in enumerate(texts):
        parts = sorted(by_doc[i], key=lambda p: p.start)
        ids = np.concatenate([np.frombuffer(p.token_ids, "<u4") for p in parts])
        assert ids[-1] == packing.SEPARATOR and tokenizer.decode(ids[:-1].tolist()) == (text or "")
        assert [p.start for p in parts] == [0, *np.cumsum([p.length for p in parts])[:-1]]
    for places in by_sequence.values():
        places.sort()
        ends = np.cumsum([length for _, length in places])
        assert [offset for offset, _ in places] == [0, *ends[:-1]] and ends[-1] <= packing.MAX_TOKENS
    assert len(by_sequence) == -(-sum(p.length for p in pieces) // packing.MAX_TOKENS)


BASE = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def base_spans(text):
    for kind, pattern in BASE.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            luhn = sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0
            if (
                kind == "email"
                or kind == "ip" and all(int(p) <= 255 for p in m[0].split("."))
                or kind == "card" and 14 <= len(digits) <= 19 and luhn
                or kind == "phone" and 10 <= len(digits) <= 15
            ):
                yield m.start(), personal_data.KINDS.index(kind), m.end()


def test_anchors_find_what_the_patterns_find():
    rng = random.Random(1)
    pieces = ["a", "1", "2", "99", ".", ".", "@", "-", " ", "+", "(", "411111111111111", "1234567", "\n", "é", "192.168.1.1"]
    anchors = personal_data._anchors()
    for _ in range(20_000):
        text = "".join(rng.choice(pieces) for _ in range(rng.randrange(16)))
        found = [s for s in personal_data.find_spans(text, anchors) if s[1] < len(BASE)]
        assert found == sorted(base_spans(text)), text


def test_personal_data_of_odd_texts(spark):
    texts = [None, "", "é joe@mail.example.com", 'token = "04dbebab91ab85"', "http://joe:secret1@example.com/", "plain text"]
    texts += ["0" * 5000 + ".1.1.1", "9" * 5000 + ".1.1.1"]
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in personal_data.find_personal_data(documents(spark, texts)).collect()}
    assert found[0] == found[1] == found[5] == []
    assert found[2] == [("email", 2, 22)] and found[3] == [("account", 9, 23)]
    assert ("login", 7, 18) in found[4]
    assert found[6] == [("ip", 0, 5006)] and found[7] == []


def test_languages(spark):
    speech = {"en": "the and that with house water", "de": "der und nicht das Haus Wasser", "fr": "le et que avec maison eau"}
    rng = random.Random(0)
    rows = [(i, " ".join(rng.choices(speech[lang].split(), k=30)), lang) for i, lang in enumerate(list(speech) * 60)]
    rows += [(1000, None, "en"), (1001, "123 !?", "de"), (1002, "der das und", None), (1003, "maison " * 200_000, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    held_out = language_id.held_out("doc_id")
    model = language_id.train(docs.filter(~held_out))
    got = {r.doc_id: r for r in language_id.identify(docs, model).collect()}
    assert all(got[i].lang_pred == lang for i, _, lang in rows[:180])
    assert [got[i].lang_pred for i in range(1000, 1004)] == ["und", "und", "de", "fr"]
    assert got[1000].rejected and got[1001].rejected and not got[1002].rejected
    flags = {r.doc_id: r.out for r in docs.select("doc_id", held_out.alias("out")).collect()}
    assert all(out == (zlib.crc32(str(i).encode()) % 4 == 2) for i, out in flags.items())
    assert {r.lang_pred for r in language_id.identify(docs, language_id.train(docs.limit(0))).collect()} == {"und"}


def test_every_row_is_judged_by_its_own_text(spark):
    rng = random.Random(0)
    speech = {"en": "the and that with house water", "de": "der und nicht das Haus Wasser"}
    rows = [(i, " ".join(rng.choices(speech[lang].split(), k=30)), lang, i) for i, lang in enumerate(list(speech) * 60)]
    rows += [(5, "12 34", None, 5), (None, "12 34", None, 6), (None, rows[0][1], None, 7), (7, None, None, 8)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score long")
    kept = language_id.keep_identified(docs)
    assert kept.schema == docs.schema
    want = Counter(row for row in rows if row[1] not in ("12 34", None))
    assert Counter(map(tuple, kept.collect())) == want


def test_mixed_rows_keep_their_columns(spark):
    rows = [(i, f"w{i} " * (i % 50), "ab"[i % 7 == 0], i, i, i) for i in range(300)] + [(None, None, None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, row_id long, slot long, size long")
    mixed = source_mixing.mix_documents(docs)
    assert mixed.columns == docs.columns
    given, taken = {row[0]: row for row in rows}, Counter()
    for row in map(tuple, mixed.collect()):
        assert row[2:] == given[row[0]][2:] and set(row[1].split()) == {f"w{row[0]}"}
        taken[row[0]] += len(row[1].split())
    sizes = {r.doc_id: r.taken for r in source_mixing.mixed_sizes(docs).collect() if r.taken}
    assert sum(taken.values()) == pytest.approx(sum(sizes.values()), rel=0.01)
    assert all(count <= 3 * (i % 50) for i, count in taken.items())


def test_copies_are_learned_from_once(spark, monkeypatch):
    texts = [f"the water of house {i}" for i in range(200)] + ["the same text"] * 3000
    docs = spark.createDataFrame([(text, "en") for text in texts], "text string, lang string").repartition(5)
    monkeypatch.setattr(language_id, "_fit", lambda rows, languages: len(rows))
    assert language_id.train(docs, sample=5000) == 201
    assert 20 <= language_id.train(docs, sample=40) <= 60


def test_nearest_vectors(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(900, 16))
    x[100:400] = x[100]  # one very common vector
    rows = [(i, v.tolist(), "c") for i, v in enumerate(x)]
    odd = [(2000, None, "c"), (2100, [0.0] * 16, "c"), (2200, [None] + [1.0] * 15, "c"), (2300, [float("nan")] * 16, "c"), (2400, [1.0], "c")]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, pivots string")
    got = defaultdict(list)
    found = permutation_index.nearest_vectors(permutation_index.usable_vectors(vectors), F.col("vec_id") % 50 == 0)
    for r in found.orderBy("query_id", "rank").collect():
        got[r.query_id].append((r.score, r.vec_id))
    hits = 0
    for q in range(0, 900, 50):
        distances = np.sqrt(((x - x[q]) ** 2).sum(1))
        distances[q] = np.inf
        nearest = np.lexsort((np.arange(900), distances))[:10]
        hits += len({i for _, i in got[q]} & set(nearest.tolist()))
        assert got[q] == sorted(got[q]) and all(s == pytest.approx(distances[i]) for s, i in got[q])
    assert set(got) == set(range(0, 900, 50)) and hits >= 0.9 * 180
    assert got[100] == [(0.0, i) for i in range(101, 111)]


def test_clustered_vectors_need_few_comparisons(spark):
    rng = np.random.default_rng(7)
    centres = rng.normal(size=(60, 16))
    shares = []
    for size in (1200, 4000):
        x = centres[rng.integers(0, 60, size)] + rng.normal(size=(size, 16)) * 0.1
        index = permutation_index.fit_index(x, 64)
        shares.append(index.share)
        assert index.probes < index.prefix
        vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, vector array<double>")
        got = defaultdict(set)
        for r in permutation_index.nearest_vectors(vectors, F.col("vec_id") % 50 == 0).collect():
            got[r.query_id].add(r.vec_id)
        hits = sum(len(got[q] & set(np.argsort(((x - x[q]) ** 2).sum(1))[1:11].tolist())) for q in range(0, size, 50))
        assert hits >= 0.9 * 10 * len(range(0, size, 50))
    assert max(shares) < 0.2 and shares[1] <= shares[0]


def test_urls_are_judged_exactly(spark):
    urls = [None, "", "no scheme", "HTTP://A.B.Example.NET/en/x?y", "http://b.example.net/de/", "http://x.org/fr/?q", "http://x.org"]
    urls += [f"http://h{i % 97}.example.com/p{i}/q#f" for i in range(3000)]
    listed = {f"h{i}.example.com/" for i in range(0, 97, 3)}
    keys = [("block", "net/"), ("allow", "example.net/en/"), ("allow", "org/fr/"), *[("hosts", k) for k in listed]]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    for r in url_filter.judge_urls(pages, spark.createDataFrame(keys, "list string, key string")).collect():
        m = re.match(r"[^:]*://([^/?#]*)([^?#]*)", urls[r.page_id] or "")
        host, path = (m[1].lower(), m[2]) if m else ("", "")
        assert (r.host, r.path) == (host, path)
        for name in ("block", "allow", "hosts"):
            fits = [k for n, k in keys if n == name and f".{host}".endswith("." + k.split("/")[0]) and path.startswith(k[k.index("/"):])]
            assert r[name] == max(fits, key=len, default=None)


def test_blocklist_of_a_million_hosts(spark, tmp_path):
    """Every third host is listed, four in five listed ones occur nowhere, and filters take several blocks."""
    url = F.concat(F.lit("http://w.host"), F.col("id"), F.when(F.col("id") % 2 == 0, "/a").otherwise(""))
    spark.range(600_000).select(F.col("id").alias("page_id"), url.alias("url")).write.parquet(f"{tmp_path}/pages.parquet")
    hosts = spark.range(1_000_000).select(F.concat(F.lit("host"), F.col("id") * 3).alias("host"))
    judged = url_filter.judged_pages(spark, str(tmp_path), hosts)
    wrong = (F.col("verdict") == "block") != (F.col("page_id") % 3 == 0)
    assert judged.agg(F.count("*"), F.count_if(wrong)).first() == (600_000, 0)


def test_unwanted_hosts_are_blocked_with_and_without_a_path(spark, tmp_path):
    urls = ["http://casino.example.com", "http://casino.example.com?x=1", "http://casino.example.com/a", "http://a.casino.example.com#b"]
    urls += ["http://example.com", "http://casinos.example.com", "http://casino.example.net/en/", "", None]
    spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").write.parquet(f"{tmp_path}/pages.parquet")
    verdicts = {r.page_id: r.verdict for r in url_filter.judged_pages(spark, str(tmp_path)).collect()}
    assert [verdicts[i] for i in range(len(urls))] == ["block"] * 4 + ["allow"] * 5


def test_repeated_passages_are_removed_once(spark):
    passage = "\n".join(f"shared line number {i} of a passage" for i in range(30))
    texts = [f"own {i}\n{passage}\nend {i}" for i in range(4)] + ["only this", "", None, "\n\n\n", "\n\n\n"]
    got = {r.doc_id: r for r in line_chunks.remove_repeated_chunks(documents(spark, texts)).collect()}
    assert [got[i].text for i in (0, 4, 5, 6, 7, 8)] == [texts[0], "only this", "", "", "\n\n\n", "\n\n\n"]
    for i in (1, 2, 3):
        assert got[i].removed_chars > len(passage) / 2
        assert got[i].text.startswith(f"own {i}") and got[i].text.endswith(f"end {i}")


def test_short_passages_are_removed_whole(spark):
    passages = {n: "\n\n".join(f"passage {n} line {i} " + "word " * (60 if n == 1 else 12) + "end" for i in range(n)) for n in range(1, 6)}
    texts = [f"before {n}\n{p}\nafter {n}" for n, p in passages.items()]
    texts += [f"own {n}\n{p}\n\nlast {n}" for n, p in passages.items()] + [p for p in passages.values()]
    # Lines that also stand elsewhere touch these passages, in the first document or in a later one.
    texts += [f"after {n}\n{p}\nbefore {n}" for n, p in passages.items()] + ["short", "short\n", "short\n\n"]
    got = {r.doc_id: r for r in line_chunks.remove_repeated_chunks(documents(spark, texts)).collect()}
    want = texts[:5] + [f"own {n}\nlast {n}" for n in passages] + [""] * 5 + [f"after {n}\nbefore {n}" for n in passages] + texts[20:]
    assert [got[i].text for i in range(len(texts))] == want
    assert [got[i].removed_chunks for i in range(len(texts))] == [0] * 5 + [1] * 15 + [0] * 3


def test_lines_that_repeat_in_any_order(spark):
    rng = random.Random(4)
    lines = [[rng.choice("abcdefghijklmnop") for _ in range(rng.randrange(1, 9))] for _ in range(60)]
    seen, want = set(), []
    for own in lines:
        gone = set()
        for i, pair in enumerate(zip(own, own[1:])):
            gone |= {i, i + 1} if pair in seen else set()
            seen.add(pair)
        want.append("\n".join(line for i, line in enumerate(own) if i not in gone))
    found = line_chunks.remove_repeated_chunks(documents(spark, ["\n".join(own) for own in lines])).collect()
    assert [r.text for r in sorted(found, key=lambda r: r.doc_id)] == want


def test_chunks_are_compared_by_their_text(spark, monkeypatch):
    texts = [f"a {i}\nb {i}\nc {i}" for i in range(5)]
    monkeypatch.setattr(line_chunks, "_hash", lambda seed, *lines: F.lit(1).cast("long"))
    got = line_chunks.remove_repeated_chunks(documents(spark, texts)).collect()
    assert {r.doc_id: r.text for r in got} == dict(enumerate(texts))


def test_long_stretches_are_cut_alike_everywhere(spark):
    lines = [f"line {i} of a long passage" for i in range(300)]
    texts = ["\n".join(lines), "\n".join(["own"] + lines[40:250] + ["end"]), "\n".join(lines[100:] + lines[:7])]
    for every in (1, 3, 16):
        got = line_chunks.remove_repeated_chunks(documents(spark, texts), chunk_lines=every).collect()
        assert {r.doc_id: r.text for r in got} == {0: texts[0], 1: "own\nend", 2: ""}


def test_chats_parse_back(spark):
    control = ["</turn>", "###", "\\", "\n", "### user:\n", "a", "#", "\n</turn>\n", " ", "%0A", "é"]
    rng = random.Random(5)
    rows = [(c, t, rng.choice(["user", "assistant", None, "a:\nb", "### x"]), "".join(rng.choices(control, k=rng.randrange(7))))
            for c in range(150) for t in range(rng.randrange(1, 5))]
    rows += [(999, None, "user", None), (999, 1, "assistant", "same"), (999, 1, "assistant", "same"), (None, 0, "user", "x")]
    chats = chat_format.format_chats(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    want = defaultdict(list)
    for conv, turn, role, text in rows:
        want[conv].append((turn is not None, turn or 0, role or "", text or ""))
    parsed = chats.select("conv_id", chat_format.parse_chat(F.col("formatted")).alias("turns"))
    assert {r.conv_id: [tuple(t) for t in r.turns] for r in parsed.collect()} == {c: [t[2:] for t in sorted(v)] for c, v in want.items()}
    for r in chat_format.chat_digests(chats).collect():
        trained = "".join(t[3] for t in sorted(want[r.conv_id]) if t[2] == "assistant")
        assert (r.loss_chars, r.loss_sha256) == (len(trained), hashlib.sha256(trained.encode()).hexdigest())


def test_empty_tables(spark):
    none = documents(spark, ["x"]).limit(0)
    for run in (
        block_naming.group_equal_texts, shingle_join.near_duplicates, source_mixing.mixed_sizes, source_mixing.mix_documents,
        personal_data.find_personal_data, line_chunks.remove_repeated_chunks, language_id.keep_identified,
        lambda d: packing.pack_documents(d, os.environ["TOKENIZER_DIR"]),
        lambda d: permutation_index.nearest_vectors(permutation_index.usable_vectors(d.selectExpr("doc_id vec_id", "array(1D) embedding")), F.lit(True)),
        lambda d: url_filter.judge_urls(d.selectExpr("doc_id page_id", "text url"), d.sparkSession.sql("select 'l' list, 'net/' key")),
        lambda d: chat_format.format_chats(d.selectExpr("doc_id conv_id", "doc_id turn", "lang role", "text")),
    ):
        assert run(none).count() == 0
