"""A table kept current by the numbered batches of a stream.

Every batch writes the new rows of the keys it changed; every ``WHOLE_EVERY``-th batch writes the
whole table instead. The table as of a batch is therefore the last whole one plus the few changes
since, however long the stream has run. Folders are named by batch number, so a batch that is run
again after a stop replaces only its own rows, and never reads them. Folders older than the last
whole table are not read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WHOLE_EVERY = 20


def last_batch(spark: SparkSession, checkpoint_dir: str) -> int | None:
    """Number of the last batch that a query has committed, if any."""
    commits = spark.read.text(f"{checkpoint_dir}/commits").select(F.input_file_name().alias("f")).distinct()
    ids = commits.select(F.regexp_extract("f", "([0-9]+)$", 1).cast("long").alias("b")).agg(F.max("b"))
    return ids.first()[0]


def _folder(log_dir: str, batch: int, every: int) -> str:
    return f"{log_dir}/{'changes' if batch % every else 'whole'}/{batch}"


def _newest(rows: DataFrame, keys: list[str]) -> DataFrame:
    others = [c for c in rows.columns if c not in keys]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*others), "batch").alias("_latest"))
    return latest.select(*keys, "_latest.*")


def _table(spark: SparkSession, log_dir: str, batch: int, schema: str, keys: list[str], every: int) -> DataFrame:
    folders = [_folder(log_dir, n, every) for n in range(batch - batch % every, batch + 1)]
    return _newest(spark.read.schema(f"{schema}, batch long").parquet(*folders), keys)


def table_as_of(
    spark: SparkSession, log_dir: str, batch: int | None, schema: str, keys: list[str], every: int = WHOLE_EVERY
) -> DataFrame:
    """The latest row of every key after ``batch``; no rows before the first batch."""
    if batch is None or batch < 0:
        return spark.createDataFrame([], schema)
    return _table(spark, log_dir, batch, schema, keys, every).drop("batch")


def write_batch(
    changes: DataFrame, log_dir: str, batch: int, schema: str, keys: list[str], every: int = WHOLE_EVERY, keep=None
) -> None:
    """Add the rows of the keys that ``batch`` changed, one per key. Rows for which ``keep`` does not
    hold are left out of whole tables. ``every`` must stay the same for the life of a stream."""
    rows = changes.withColumn("batch", F.lit(batch).cast("long"))
    if batch and batch % every == 0:
        rows = _newest(_table(changes.sparkSession, log_dir, batch - 1, schema, keys, every).unionByName(rows), keys)
        rows = rows if keep is None else rows.filter(keep)
    rows.write.mode("overwrite").parquet(_folder(log_dir, batch, every))
