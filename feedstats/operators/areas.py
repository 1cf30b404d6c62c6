"""Posts by watched area, for area tables of any size.

Every box is dealt to the cells of a grid whose cells are at least as large as the box, so it touches
four of them at most. Points are dealt to one cell of each grid in use. Boxes and points of the same
cell are then compared exactly; Spark splits the rows of a cell that holds very many points.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedstats.functions.time import instant
from feedstats.operators.posts import drop_malformed, point, with_tokens
from feedstats.session import stored

# Cell sizes are powers of two, from 2**-10 degrees to the whole globe.
LEVELS = range(-10, 10)
TOP_WORDS = 10


def _cell(degrees: Column, level: Column) -> Column:
    return F.floor(degrees / F.pow(F.lit(2.0), level))


def _inside(area: str = "area") -> Column:
    """Whether the point lies in the area's box, edges included."""
    test = F.col("latitude").between(F.col(f"{area}.south"), F.col(f"{area}.north")) & F.col("longitude").between(
        F.col(f"{area}.west"), F.col(f"{area}.east")
    )
    return F.coalesce(test, F.lit(False))


def join_areas(rows: DataFrame, areas: DataFrame) -> DataFrame:
    """``rows`` with the name of each area that they lie in, as ``area``; once per area.

    ``rows`` have longitude, latitude and place_id; ``areas`` have one row per area with a box (south,
    west, north, east), a place_id or both. A row lies in an area if its point is in the box or its
    place is the area's. Boxes that lack a bound hold no points.
    """
    areas = areas.select(F.struct("area", "south", "west", "north", "east", "place_id").alias("area"))
    extent = F.greatest(F.col("area.north") - F.col("area.south"), F.col("area.east") - F.col("area.west"))
    level = F.ceil(F.log2(F.greatest(extent, F.lit(2.0 ** LEVELS[0])))).cast("int")
    boxes = areas.filter("area.south <= area.north and area.west <= area.east").withColumn(
        "level", F.least(level, F.lit(LEVELS[-1]))
    )
    used = sorted(r.level for r in boxes.select("level").distinct().collect())

    def cells(low: str, high: str) -> Column:
        return F.explode(F.sequence(_cell(F.col(low), F.col("level")), _cell(F.col(high), F.col("level"))))

    boxes = boxes.select("*", cells("area.south", "area.north").alias("y")).select("*", cells("area.west", "area.east").alias("x"))
    levels = F.explode(F.array(*[F.lit(number) for number in used]).cast("array<int>"))
    points = rows.filter("longitude is not null and latitude is not null").withColumn("level", levels)
    points = points.withColumn("y", _cell(F.col("latitude"), F.col("level"))).withColumn("x", _cell(F.col("longitude"), F.col("level")))
    by_box = points.join(boxes, ["level", "y", "x"]).filter(_inside())

    places = areas.filter("area.place_id is not null")
    by_place = rows.join(places, rows["place_id"] == F.col("area.place_id")).filter(~_inside())
    columns = [F.col("area.area").alias("area"), *[F.col(name) for name in rows.columns]]
    return by_box.select(*columns).union(by_place.select(*columns))


def area_report(posts: DataFrame, areas: DataFrame, top: int = TOP_WORDS) -> DataFrame:
    """One row per area, also for those without posts: posts, authors, time span and most frequent words."""
    located = with_tokens(drop_malformed(posts)).select(
        *point(F.col("coordinates.coordinates")),
        F.col("place.id").alias("place_id"),
        F.col("user.id").alias("user_id"),
        "created_at",
        "tokens",
    )
    found = stored(join_areas(located.filter("longitude is not null or place_id is not null"), areas), "area-posts")
    written_at = instant(F.col("created_at"))
    totals = found.groupBy("area").agg(
        F.count(F.lit(1)).alias("posts"),
        F.count_distinct("user_id").alias("authors"),
        F.min(written_at).alias("first_post"),
        F.max(written_at).alias("last_post"),
    )
    counts = found.select("area", F.explode("tokens").alias("word")).groupBy("area", "word").count()
    place = F.row_number().over(Window.partitionBy("area").orderBy(F.desc("count"), "word"))
    best = counts.withColumn("place", place).filter(F.col("place") <= top)
    words = best.groupBy("area").agg(F.sort_array(F.collect_list(F.struct("place", "word", "count"))).alias("words"))
    named = F.transform("words", lambda w: F.struct(w["word"].alias("word"), w["count"].alias("count")))
    return areas.select("area").join(totals, "area", "left").join(words, "area", "left").select(
        "area",
        F.coalesce("posts", F.lit(0)).alias("posts"),
        F.coalesce("authors", F.lit(0)).alias("authors"),
        "first_post",
        "last_post",
        F.coalesce(named, F.array().cast("array<struct<word: string, count: bigint>>")).alias("top_words"),
    )
