"""Streaming sources and the run-to-completion helper used by the streaming jobs."""

from __future__ import annotations

import glob
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery


def stream_path(path: str) -> str:
    """A path the file stream source accepts: folders as they are; a single file as a glob
    matching only itself (the source needs a folder or a pattern)."""
    if os.path.isfile(path) or (not os.path.isdir(path) and not glob.has_magic(path) and path.endswith(".parquet")):
        return path[:-1] + "[" + path[-1] + "]"
    return path


def read_stream(
    spark: SparkSession, path: str, fmt: str = "parquet", schema=None, max_files: int | None = None
) -> DataFrame:
    """Stream the files of a table (one file per micro-batch slice when ``max_files`` is set).

    The schema is taken from the files present when none is given.
    """
    if schema is None:
        schema = spark.read.format(fmt).load(path).schema
    reader = spark.readStream.format(fmt).schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.load(stream_path(path))


def run_available(query: StreamingQuery) -> StreamingQuery:
    """Wait for a query started with ``availableNow`` and re-raise its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query
