"""Post archives: the declared post schema, readers and the SQL view.

Posts are nested like the feed's JSON. Every reader conforms its input to one declared
schema, so later steps can rely on every field existing (absent fields are null).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_INDICES = "indices: array<bigint>"
_USER = (
    "struct<id: bigint, id_str: string, name: string, screen_name: string, location: string, "
    "followers_count: bigint, verified: boolean, created_at: string, lang: string>"
)
_ENTITIES = (
    "struct<"
    f"hashtags: array<struct<text: string, {_INDICES}>>, "
    f"symbols: array<struct<text: string, {_INDICES}>>, "
    f"user_mentions: array<struct<id: bigint, screen_name: string, name: string, {_INDICES}>>, "
    f"urls: array<struct<url: string, expanded_url: string, display_url: string, {_INDICES}>>, "
    f"media: array<struct<id: bigint, url: string, media_url: string, type: string, {_INDICES}>>>"
)
_COORDINATES = "struct<type: string, coordinates: array<double>>"
_PLACE = "struct<id: string, full_name: string, country_code: string>"
_EMBEDDED = (
    f"struct<created_at: string, id: bigint, id_str: string, text: string, lang: string, "
    f"user: {_USER}, entities: {_ENTITIES}, coordinates: {_COORDINATES}, place: {_PLACE}, "
    "retweet_count: bigint, favorite_count: bigint>"
)

# The declared schema of one post record (DDL). Embedded posts are unrolled one level.
POST_SCHEMA_DDL = (
    "id bigint, id_str string, created_at string, text string, source string, "
    "truncated boolean, in_reply_to_status_id bigint, in_reply_to_screen_name string, "
    f"lang string, user {_USER}, entities {_ENTITIES}, retweeted_status {_EMBEDDED}, "
    f"quoted_status {_EMBEDDED}, is_quote_status boolean, coordinates {_COORDINATES}, "
    f"place {_PLACE}, retweet_count bigint, favorite_count bigint"
)


def post_schema() -> T.StructType:
    """The declared post schema as a StructType."""
    return T._parse_datatype_string(POST_SCHEMA_DDL)


def read_posts(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Load posts with the declared schema; JSON lines use PERMISSIVE mode.

    An empty file gives no posts. Nested columns the query does not use are pruned at the
    scan because the schema is fixed up front.
    """
    reader = spark.read.schema(POST_SCHEMA_DDL)
    if fmt == "json":
        return reader.option("mode", "PERMISSIVE").json(path)
    return reader.format(fmt).load(path)


def read_posts_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Load JSON lines inferring their schema, then conform to the declared schema.

    Inference costs a pass over the input; a missing path raises.
    """
    return conform_posts(spark.read.json(path))


def conform_posts(df: DataFrame) -> DataFrame:
    """Cast any post-shaped frame to the declared schema, filling absent fields with nulls.

    Without a ``user`` column the frame cannot be attributed to authors and the result is
    empty (with the declared columns), so every word report comes out empty.
    """
    schema = post_schema()
    has_user = "user" in df.columns
    cols = [_conform(df, field.name, field.dataType).alias(field.name) for field in schema.fields]
    out = df.select(*cols)
    return out if has_user else out.limit(0)


def _conform(df: DataFrame, name: str, dtype: T.DataType):
    if name not in df.columns:
        return F.lit(None).cast(dtype)
    return _cast_like(F.col(name), df.schema[name].dataType, dtype)


def _cast_like(col, have: T.DataType, want: T.DataType):
    """Cast ``col`` of type ``have`` to ``want`` field by field, nulls where a field is absent."""
    if isinstance(want, T.StructType):
        if not isinstance(have, T.StructType):
            return F.lit(None).cast(want)
        present = {f.name: f.dataType for f in have.fields}
        parts = [
            (_cast_like(col[f.name], present[f.name], f.dataType) if f.name in present
             else F.lit(None).cast(f.dataType)).alias(f.name)
            for f in want.fields
        ]
        return F.when(col.isNull(), F.lit(None).cast(want)).otherwise(F.struct(*parts))
    if isinstance(want, T.ArrayType):
        if not isinstance(have, T.ArrayType):
            return F.lit(None).cast(want)
        if isinstance(want.elementType, T.StructType):
            return F.transform(col, lambda x: _cast_like(x, have.elementType, want.elementType))
        if isinstance(have.elementType, T.StringType) and not isinstance(want.elementType, T.StringType):
            # An always-empty JSON array is inferred as array<string>.
            return F.transform(col, lambda x: x.try_cast(want.elementType))
        return col.cast(want)
    if isinstance(want, T.StringType) or type(have) is type(want):
        return col.cast(want)
    return col.try_cast(want)


def register_posts(df: DataFrame, name: str = "posts", cache: bool = True) -> T.StructType:
    """Expose posts as a SQL view (optionally cached) and return its schema."""
    view = df.persist() if cache else df
    view.createOrReplaceTempView(name)
    return view.schema
