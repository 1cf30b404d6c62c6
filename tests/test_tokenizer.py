import pytest
from pyspark.sql import functions as F

from feedstats.functions.text import tokenize
from feedstats.functions.time import time_slice
from feedstats.operators.posts import post_tokens
from feedstats.sources.tables import load
from tests import brute

CASES = [
    ("Go #spark now", [[3, 9]], ["#spark", "Go", "now"]),
    ("hi \U0001F600 #sun", [[5, 9]], ["#sun", "hi"]),
    ("see http://a.b/c", [[5, 17]], ["http://a.b/c", "see"]),
    ("a\n#one #two\n7/8", [[3, 7], [8, 12]], ["#two", "#one", "a", "7", "8"]),
    ("go #up ok", [[2, 5]], ["#up", "go", "ok"]),
    ("ab@cdef", [[2, 5]], ["@cd", "abef"]),
    ("abcd#x", [[4, 6], [4, 6]], ["#x", "cd", "ab"]),
    ("perché l'uomo naïve 3.5", [], ["perch", "l'uomo", "na", "ve", "3", "5"]),
    ("cut …", [[4, 5]], ["cut"]),
    ("#solo", [], ["solo"]),
    ("", [], []),
    ("ab", [[0, 5]], ["ab"]),
    (None, [[0, 1]], []),
    ("x y", None, ["x", "y"]),
    ("a\tb #c", [[4, 6], [-1, 2], [None, 3]], ["#c", "a", "b"]),
    ("don't 'q' a''b", [], ["don't", "q", "a''b"]),
]


@pytest.mark.parametrize("text,spans,expected", CASES)
def test_tokenizer_cases(spark, text, spans, expected):
    df = spark.createDataFrame([(text, spans)], "text string, spans array<array<bigint>>")
    got = df.select(tokenize(F.col("text"), F.col("spans")).alias("t")).first()["t"]
    assert got == expected
    assert brute.tokenize(text, spans) == expected


SLICES = [
    ("Fri Mar 01 05:59:59 +0000 2024", 6, "2024-03-01 00:00 - 2024-03-01 05:59"),
    ("Fri Mar 01 06:00:00 +0000 2024", 6, "2024-03-01 06:00 - 2024-03-01 11:59"),
    ("Fri Mar 01 01:00:00 +0200 2024", 6, "2024-03-01 00:00 - 2024-03-01 05:59"),
    ("Fri Mar 01 23:30:00 +0000 2024", 5, "2024-03-01 20:00 - 2024-03-02 00:59"),
    ("Sat Mar 02 00:30:00 +0000 2024", 5, "2024-03-02 00:00 - 2024-03-02 04:59"),
    ("Sun Mar 10 02:30:00 -0500 2024", 6, "2024-03-10 00:00 - 2024-03-10 05:59"),
    ("2024-03-01T05:00:00Z", 6, None),
    ("Fri Feb 30 05:00:00 +0000 2024", 6, None),
    ("Fri Mar 01 25:00:00 +0000 2024", 6, None),
    (None, 6, None),
]


@pytest.mark.parametrize("created_at,hours,label", SLICES)
def test_time_slices(spark, created_at, hours, label):
    df = spark.createDataFrame([(created_at,)], "created_at string")
    assert df.select(time_slice(F.col("created_at"), hours).alias("s")).first()["s"] == label


def test_slice_hours_rejected():
    with pytest.raises(ValueError):
        time_slice(F.col("created_at"), 0)


def test_tokens_match_brute_force_on_posts(spark, small_dir):
    posts = load(spark, small_dir, "posts")
    rows = (
        post_tokens(posts)
        .select(F.col("content.text").alias("text"), F.col("tokens"),
                F.concat(*[F.coalesce(F.transform(F.col("content")[n], lambda e: e["indices"]), F.array())
                           for n in ("hashtags", "media", "urls", "user_mentions")]).alias("spans"))
        .collect()
    )
    assert rows
    bad = [(r.text, r.spans, r.tokens) for r in rows if brute.tokenize(r.text, r.spans) != r.tokens]
    assert not bad[:3]


def test_slices_ignore_the_session_time_zone(spark):
    df = spark.createDataFrame(
        [("Sun Mar 10 02:30:00 -0500 2024",), ("Sat Mar 09 23:59:59 +0900 2024",)], "created_at string"
    )
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        got = [r.s for r in df.select(time_slice(F.col("created_at"), 6).alias("s")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == ["2024-03-10 00:00 - 2024-03-10 05:59", "2024-03-09 18:00 - 2024-03-09 23:59"]
