"""Compaction of keyed logs: the latest record per key, tombstones removed.

"Latest" is the highest offset (log position), never the latest time.  The
pick is an aggregate, which combines map-side, so a key holding a large share of
the log costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidelog.sources.topics import RECORD_ID, fetch_records


def latest_per_key(df: DataFrame, keys: list[str], order: Column | str = "offset", tombstone: str | None = "value") -> DataFrame:
    """For each key the row with the highest ``order``; a null ``tombstone``
    column in that row deletes the key.  Choosing first and deleting after
    keeps deleted keys deleted."""
    order_col = F.col(order) if isinstance(order, str) else order
    latest = df.groupBy(*keys).agg(F.max_by(F.struct(*[F.col(c) for c in df.columns]), order_col).alias("_latest"))
    out = latest.select("_latest.*")
    if tombstone:
        out = out.where(F.col(tombstone).isNotNull())
    return out


def latest_ids(log: DataFrame, keys: list[str], tombstone: str = "value") -> DataFrame:
    """The identities of the records a full compaction keeps.

    ``keys`` include topic and partition.  Only keys, offsets and one flag are
    aggregated, all of them by hash; no payload is sorted or shuffled.
    """
    deleted = F.max_by(F.col(tombstone).isNull(), F.col("offset")).alias("_deleted")
    return log.groupBy(*keys).agg(F.max("offset").alias("offset"), deleted).where(~F.col("_deleted")).select(*RECORD_ID)


def compact(log: DataFrame, keys: list[str]) -> DataFrame:
    """The latest record of each key of a topic, without those that are tombstones."""
    return fetch_records(log, latest_ids(log, keys))


def compact_below(log: DataFrame, cutoffs: DataFrame, keys: list[str]) -> DataFrame:
    """Compact only the part of each partition below its cutoff offset.

    ``cutoffs`` has ``topic, partition, cutoff``.  Records at or above the
    cutoff are all kept; below it each key keeps its latest record, dropped
    if that is a tombstone.
    """
    tagged = log.join(cutoffs.select("topic", "partition", "cutoff"), ["topic", "partition"], "left")
    head = F.col("offset") < F.col("cutoff")
    tail = tagged.where(~F.coalesce(head, F.lit(False))).select(*log.columns).distinct()
    compacted = compact(tagged.where(head).select(*log.columns), keys)
    return tail.unionByName(compacted)
