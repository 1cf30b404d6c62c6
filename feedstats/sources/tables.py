"""Loading the raw input tables of a tables folder (one Parquet file or folder per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedstats.sources.posts import read_posts


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one raw table; posts are read with the declared post schema."""
    path = table_path(tables_dir, name)
    if name == "posts":
        return read_posts(spark, path)
    return spark.read.parquet(path)
