"""One archive out of the old one, the live feed and search results.

Each post is kept once, in its latest version. The feed's notices are obeyed wherever they stand:
deleted posts go, and so do the locations that a user has withdrawn, also from the copies of a post
that others retweet or quote.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedstats.operators.posts import point, version
from feedstats.session import stored
from feedstats.sources.feed import is_one_object, message_kind, parse_feed_posts, strip_cr
from feedstats.sources.search import search_posts_archive

NOTICES = (
    "`delete` struct<status: struct<id: bigint>>, scrub_geo struct<user_id: bigint, up_to_status_id: bigint>"
)


def clean_archive(posts: DataFrame, lines: DataFrame, pages: DataFrame) -> DataFrame:
    """Whole posts in the declared schema, and ``sources``, the inputs that hold them."""
    inputs = {"archive": posts, "feed": parse_feed_posts(lines)[0].select("post.*"), "search": search_posts_archive(pages)}
    rows = reduce(DataFrame.unionByName, [df.withColumn("input", F.lit(name)) for name, df in inputs.items()])
    latest = (
        rows.filter("id is not null")
        .groupBy("id")
        .agg(
            F.max_by(F.struct(*posts.columns), version(*point(F.col("coordinates.coordinates")))).alias("post"),
            F.array_sort(F.collect_set("input")).alias("sources"),
        )
        .select("post.*", "sources")
    )

    value = F.col("value")
    notices = lines.filter(message_kind(value).isin("delete", "scrub_geo") & is_one_object(value)).select(
        F.from_json(strip_cr(value), NOTICES).alias("notice")
    )
    deleted = notices.select(F.col("notice.delete.status.id").alias("id")).filter("id is not null").distinct()
    # Written, so that the posts of a busy author can be dealt to several tasks when joined.
    withdrawn = stored(
        notices.select("notice.scrub_geo.*")
        .filter("user_id is not null")
        .groupBy(F.col("user_id").alias("__user"))
        .agg(F.max("up_to_status_id").alias("__up_to")),
        "withdrawn-locations",
    )
    kept = latest.join(deleted, "id", "left_anti")
    for embedded in (None, "retweeted_status", "quoted_status"):
        post = F.struct("id", "user") if embedded is None else F.col(embedded)
        kept = kept.join(withdrawn, post["user"]["id"] == F.col("__user"), "left")
        hidden = F.coalesce(post["id"] <= F.col("__up_to"), F.lit(False))
        for part in ("coordinates", "place"):
            if embedded is None:
                kept = kept.withColumn(part, F.when(~hidden, F.col(part)))
            else:
                without = post.withField(part, F.when(~hidden, post[part]))
                kept = kept.withColumn(embedded, without)
        kept = kept.drop("__user", "__up_to")
    return kept.select(*posts.columns, "sources")
