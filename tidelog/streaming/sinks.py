"""Sinks for ``foreachBatch`` that stay exact when a micro-batch is retried.

Every micro-batch is written to its own folder named by the batch id and
overwritten on a retry, so a batch counts once however often it runs.
Readers turn the folders back into a table:

- an append sink is the union of all batches;
- an update sink is a changelog: the current state is the row of the latest
  batch for every key;
- a complete sink holds the whole result in every batch: the latest wins.

A keyed insert sink (for copies that must survive lost progress) writes only
rows whose key is not in the output yet.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.sources.tables import _exists

BATCH = "batch_id"


def batch_writer(path: str, transform: Callable[[DataFrame], DataFrame] | None = None) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each batch to ``path/batch-<id>``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        out = transform(batch) if transform else batch
        out.withColumn(BATCH, F.lit(batch_id).cast("bigint")).write.mode("overwrite").parquet(f"{path}/batch-{batch_id:012d}")

    return write


def read_batches(spark: SparkSession, path: str) -> DataFrame | None:
    if not _exists(spark, path):
        return None
    return spark.read.option("recursiveFileLookup", "true").parquet(path)


def read_appended(spark: SparkSession, path: str) -> DataFrame | None:
    """All rows of an append sink."""
    df = read_batches(spark, path)
    return None if df is None else df.drop(BATCH)


def read_state(spark: SparkSession, path: str, keys: list[str], deleted: str | None = None) -> DataFrame | None:
    """Current state of an update sink: per key, the row of its latest batch.

    With ``deleted`` a row whose column of that name is null removes the key.
    """
    df = read_batches(spark, path)
    if df is None:
        return None
    latest = df.groupBy(*keys).agg(F.max_by(F.struct(*[F.col(c) for c in df.columns]), F.col(BATCH)).alias("_r")).select("_r.*")
    if deleted:
        latest = latest.where(F.col(deleted).isNotNull())
    return latest.drop(BATCH)


def read_complete(spark: SparkSession, path: str) -> DataFrame | None:
    """The result held by the latest batch of a complete sink."""
    df = read_batches(spark, path)
    if df is None:
        return None
    last = df.agg(F.max(BATCH)).first()[0]
    return df.where(F.col(BATCH) == last).drop(BATCH)


def _equal(a: DataFrame, b: DataFrame, columns: list[str]) -> list[Column]:
    """Join conditions under which nulls are equal."""
    return [a[c].eqNullSafe(b[c]) for c in columns]


def keyed_insert_writer(
    path: str,
    keys: list[str],
    partition_by: list[str],
    range_col: str | None = None,
    progress_path: str | None = None,
) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that inserts only rows whose key is new.

    The output is partitioned by ``partition_by``; each batch reads back only
    the output partitions it touches and, with ``range_col``, only the rows
    inside the batch's range of that column (pushed to the Parquet reader),
    so the check costs about as much as the batch, not the whole output.  A
    batch that is retried, or replayed after its progress was lost, finds
    its rows already present and adds nothing, so the output holds every key
    once whatever the number of runs.  With ``progress_path`` each batch also
    records, per output partition, the largest ``range_col`` it handled.
    """

    bounds = F.col(range_col) if range_col else F.lit(None)
    no_null = reduce(and_, [F.col(k).isNotNull() for k in keys])

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch.dropDuplicates(keys).persist()  # read for its ranges, then to be inserted
        ranges = rows.groupBy(*partition_by).agg(F.min(bounds).alias("_low"), F.max(bounds).alias("_high"), F.bool_and(no_null).alias("_no_null")).persist()
        try:
            insert(rows, ranges, batch_id)
        finally:
            ranges.unpersist()
            rows.unpersist()

    def insert(rows: DataFrame, ranges: DataFrame, batch_id: int) -> None:
        spark = rows.sparkSession
        if progress_path and range_col is not None:
            progress = ranges.select(*partition_by, F.col("_high").alias(f"max_{range_col}"), F.lit(batch_id).cast("bigint").alias(BATCH))
            progress.write.mode("overwrite").parquet(f"{progress_path}/batch-{batch_id:012d}")
        if _exists(spark, path):
            lo, hi, no_nulls = ranges.agg(F.min("_low"), F.max("_high"), F.bool_and("_no_null")).first()
            if no_nulls is None:  # an empty batch
                return
            existing = spark.read.schema(rows.schema).parquet(path).select(*keys)
            if range_col is not None:
                existing = existing.where(F.col(range_col).isNull() | F.col(range_col).between(lo, hi))
            existing = existing.join(ranges, _equal(existing, ranges, partition_by), "left_semi")
            # The rows are already partitioned and sorted by key, which only plain equality can use; matching nulls shuffles them again.
            same = [rows[k] == existing[k] for k in keys] if no_nulls else _equal(rows, existing, keys)
            rows = rows.join(existing, same, "left_anti")
        rows.write.mode("append").partitionBy(*partition_by).parquet(path)

    return write


def kafka_writer(bootstrap_servers: str, topic: str, options: dict[str, str] | None = None) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function publishing each batch's ``key`` and ``value`` to a live topic.

    Producer settings (``kafka.acks``, ``kafka.retries``, ...) pass through.
    Delivery is at least once: a retried batch is sent again.  Needs the
    ``spark-sql-kafka`` package on the cluster.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        writer = (
            batch.select(F.col("key").cast("string"), F.col("value"))
            .write.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option("topic", topic)
        )
        for k, v in (options or {}).items():
            writer = writer.option(k, v)
        writer.save()

    return write
