"""Selecting posts: tracked phrases, followed authors, areas, languages, samples, search.

These are the selection rules of the capture and search tools, applied to posts already
landed. Small literal parameter lists become column expressions; a large set of followed
ids can be given as a DataFrame and is then used in a semi-join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedstats.functions.text import let
from feedstats.operators.posts import drop_malformed, with_tokens


def phrase_words(phrase: str) -> list[str]:
    return [w for w in phrase.lower().split(" ") if w]


def terms(tokens: Column) -> Column:
    """Lower-cased tokens with one leading ``#`` or ``@`` removed."""
    return F.transform(tokens, lambda t: F.lower(F.regexp_replace(t, "^[#@]", "")))


def first_matching_phrase(terms_col: Column, phrases: Sequence[str]) -> Column:
    """The first phrase (in list order) all of whose words are among ``terms_col``."""
    out = F.lit(None).cast("string")
    for phrase in reversed(list(phrases)):
        words = phrase_words(phrase)
        if not words:
            continue
        test = F.lit(True)
        for w in words:
            test = test & F.array_contains(terms_col, F.lit(w))
        out = F.when(test, F.lit(phrase)).otherwise(out)
    return out


def match_terms(posts: DataFrame, phrases: Sequence[str], column: str = "phrase") -> DataFrame:
    """Rows matching a tracked phrase, with the first matching phrase in ``column``.

    The phrase comes out of a generator, below which the null filter cannot be moved: so each
    post is tokenized once.
    """
    tokens = with_tokens(drop_malformed(posts), "_tokens")
    phrase = let(terms(F.col("_tokens")), lambda words: first_matching_phrase(words, phrases))
    matched = tokens.select("*", F.explode_outer(F.array(phrase)).alias(column))
    return matched.filter(F.col(column).isNotNull()).drop("_tokens")


def match_authors(posts: DataFrame, follow: Sequence[int] | DataFrame) -> DataFrame:
    """Rows whose outer ``user.id`` is followed; a null user never matches."""
    uid = F.col("user")["id"]
    if isinstance(follow, DataFrame):
        ids = follow.select(F.col(follow.columns[0]).alias("_uid")).distinct()
        return posts.join(ids, uid == F.col("_uid"), "left_semi")
    return posts.filter(uid.isin(list(follow)))


def in_boxes(lon: Column, lat: Column, boxes: Sequence[tuple[float, float, float, float]]) -> Column:
    """Point inside any ``(south, west, north, east)`` box, edges included."""
    test = F.lit(False)
    for south, west, north, east in boxes:
        test = test | (lat.between(F.lit(south), F.lit(north)) & lon.between(F.lit(west), F.lit(east)))
    return test


def match_area(
    posts: DataFrame,
    boxes: Sequence[tuple[float, float, float, float]] = (),
    place_ids: Sequence[str] = (),
) -> DataFrame:
    """Rows whose point lies in a box, or whose ``place.id`` is listed.

    The point is ``coordinates.coordinates = [longitude, latitude]``; fewer than two values
    never match a box. Adds ``longitude`` and ``latitude``.
    """
    point = F.col("coordinates")["coordinates"]
    has_point = F.coalesce(F.size(point) >= 2, F.lit(False))
    with_point = posts.withColumn("longitude", F.when(has_point, F.get(point, 0))).withColumn(
        "latitude", F.when(has_point, F.get(point, 1))
    )
    test = F.coalesce(has_point & in_boxes(F.col("longitude"), F.col("latitude"), boxes), F.lit(False))
    if place_ids:
        test = test | F.coalesce(F.col("place")["id"].isin(list(place_ids)), F.lit(False))
    return with_point.filter(test)


def match_language(posts: DataFrame, codes: Sequence[str]) -> DataFrame:
    """Rows whose ``lang`` equals one of ``codes`` exactly."""
    return posts.filter(F.col("lang").isin(list(codes)))


def sample_threshold(fraction: float) -> int:
    if not 0 <= fraction <= 1:
        raise ValueError(f"fraction must lie in [0, 1], got {fraction}")
    return int(fraction * 2**32)


def sample_hash(post_id: Column) -> Column:
    """First 8 hex digits of MD5 of the decimal id, as an unsigned integer."""
    return F.conv(F.substring(F.md5(post_id.cast("string")), 1, 8), 16, 10).cast("bigint")


def in_sample(post_id: Column, fraction: float) -> Column:
    """Whether an id belongs to the repeatable sample; a null id does not."""
    return F.coalesce(sample_hash(post_id) < F.lit(sample_threshold(fraction)), F.lit(False))


def sample_posts(posts: DataFrame, fraction: float) -> DataFrame:
    """A repeatable sample: an id's rows are all kept or all dropped."""
    return posts.filter(in_sample(F.col("id"), fraction))


def search_posts(
    posts: DataFrame,
    phrases: Sequence[str],
    count: int = 250,
    page_size: int = 100,
    max_id: int | None = None,
) -> DataFrame:
    """At most ``count`` distinct matching ids, highest first, numbered into pages.

    A bounded top-k over the distinct ids (no global sort); ``max_id`` keeps ids <= it.
    """
    matched = match_terms(posts, phrases).select("id").filter(F.col("id").isNotNull())
    if max_id is not None:
        matched = matched.filter(F.col("id") <= F.lit(max_id))
    top = matched.distinct().orderBy(F.col("id").desc()).limit(count)
    r = F.row_number().over(Window.orderBy(F.col("id").desc())) - 1
    return top.withColumn("_r", r).select(
        "id",
        F.floor(F.col("_r") / page_size).cast("int").alias("page"),
        (F.col("_r") % page_size).cast("int").alias("position"),
    )


# -- DuckDB statements of the standard selections over the raw ``posts`` table ---------------

MATCH_AUTHORS_SQL = """
SELECT id, "user".id AS user_id, "user".screen_name AS screen_name
FROM posts WHERE "user".id IN (1100000000, 1100007919)
"""

MATCH_AREA_SQL = """
WITH p AS (
  SELECT id,
         CASE WHEN len(coordinates.coordinates) >= 2 THEN coordinates.coordinates[1] END AS longitude,
         CASE WHEN len(coordinates.coordinates) >= 2 THEN coordinates.coordinates[2] END AS latitude
  FROM posts)
SELECT id, longitude, latitude FROM p
WHERE (latitude BETWEEN -10 AND 30 AND longitude BETWEEN -20 AND 40)
   OR (latitude BETWEEN 45 AND 60 AND longitude BETWEEN 100 AND 150)
"""

MATCH_LANGUAGE_SQL = "SELECT id, lang FROM posts WHERE lang IN ('fr', 'de')"

SAMPLE_POSTS_SQL = """
SELECT id, "user".screen_name AS screen_name FROM posts
WHERE CAST(('0x' || substr(md5(CAST(id AS VARCHAR)), 1, 8)) AS BIGINT) < 429496729
"""
