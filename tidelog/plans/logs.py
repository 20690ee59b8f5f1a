"""Keyed logs and changelogs: compaction, consumer lag, count changelogs, lateness."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.functions.binary import bytes_to_long
from tidelog.functions.clicks import metric_name
from tidelog.operators.compaction import compact, compact_below, latest_ids
from tidelog.operators.ordering import max_before, previous_value
from tidelog.plans.common import click_log, table
from tidelog.session import new_work_dir
from tidelog.sources.topics import distinct_records, read_topic, table_path

KEYED = ["topic", "partition", "key"]


def update_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The compacted keyed topic of user profiles."""
    return read_topic(spark, table_path(tables_dir, "update_log"))


def log_compaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current state of a keyed topic: highest-offset record per key, tombstones removed."""
    return compact(update_log(spark, tables_dir), KEYED)


LOG_COMPACTION_SQL = """
SELECT key, value, topic, "partition", "offset", "timestamp" FROM (
  SELECT * FROM update_log QUALIFY row_number() OVER (PARTITION BY topic, "partition", key ORDER BY "offset" DESC) = 1
) WHERE value IS NOT NULL
"""


def compaction_savings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per partition of the keyed topic: records, records kept by full compaction, and the share removed."""
    log_df = update_log(spark, tables_dir)
    records = distinct_records(log_df.select("topic", "partition", "offset")).groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("records")
    )
    kept = latest_ids(log_df, KEYED).groupBy("topic", "partition").agg(F.count(F.lit(1)).alias("kept"))
    joined = records.join(kept, ["topic", "partition"], "left").withColumn("kept", F.coalesce("kept", F.lit(0)).cast("bigint"))
    return joined.select(
        "topic",
        "partition",
        "records",
        "kept",
        (F.col("records") - F.col("kept")).alias("removed"),
        ((F.col("records") - F.col("kept")) / F.col("records")).alias("removed_share"),
    )


COMPACTION_SAVINGS_SQL = """
WITH r AS (SELECT topic, "partition", count(*) AS records FROM (SELECT DISTINCT topic, "partition", "offset" FROM update_log) GROUP BY ALL),
k AS (
  SELECT topic, "partition", count(*) AS kept FROM (
    SELECT * FROM update_log QUALIFY row_number() OVER (PARTITION BY topic, "partition", key ORDER BY "offset" DESC) = 1
  ) WHERE value IS NOT NULL GROUP BY ALL
)
SELECT r.topic, r."partition", r.records, COALESCE(k.kept, 0) AS kept, r.records - COALESCE(k.kept, 0) AS removed,
  (r.records - COALESCE(k.kept, 0)) / r.records AS removed_share
FROM r LEFT JOIN k USING (topic, "partition")
"""

# Default cutoff instant for partial compaction.
DEFAULT_CUTOFF_AT = "2025-06-08 00:00:00Z"


def default_cutoffs(log_df: DataFrame, at: str = DEFAULT_CUTOFF_AT) -> DataFrame:
    """Per partition, the first offset at or after ``at``, or one past the last offset."""
    late = F.col("timestamp") >= F.to_timestamp(F.lit(at))
    return log_df.groupBy("topic", "partition").agg(
        F.coalesce(F.min(F.when(late, F.col("offset"))), F.max("offset") + 1).alias("cutoff")
    )


def partial_compaction(spark: SparkSession, tables_dir: str, cutoffs: DataFrame | None = None) -> DataFrame:
    """Compact below a cutoff offset per partition; keep the tail whole."""
    log_df = update_log(spark, tables_dir)
    cuts = cutoffs if cutoffs is not None else default_cutoffs(log_df)
    return compact_below(log_df, cuts, KEYED)


PARTIAL_COMPACTION_SQL = """
WITH c AS (
  SELECT topic, "partition", COALESCE(min("offset") FILTER (WHERE "timestamp" >= TIMESTAMPTZ '2025-06-08 00:00:00+00'),
    max("offset") + 1) AS cutoff FROM update_log GROUP BY ALL
), r AS (SELECT DISTINCT u.*, c.cutoff FROM update_log u JOIN c USING (topic, "partition"))
SELECT key, value, topic, "partition", "offset", "timestamp" FROM r WHERE "offset" >= cutoff
UNION ALL
SELECT key, value, topic, "partition", "offset", "timestamp" FROM (
  SELECT * FROM r WHERE "offset" < cutoff
  QUALIFY row_number() OVER (PARTITION BY topic, "partition", key ORDER BY "offset" DESC) = 1
) WHERE value IS NOT NULL
"""


def consumer_lag(log_df: DataFrame, commits: DataFrame) -> DataFrame:
    """Committed position, log end and lag per group and partition.

    Every committed (group, topic, partition) appears, and so does every
    partition of a committed topic that the group never committed (with a
    null position).  A partition missing from the log has a null end.
    """
    ends = log_df.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("log_end_offset"))
    current = commits.groupBy("group_id", "topic", "partition").agg(
        F.max_by("committed_offset", F.struct("committed_at", "committed_offset")).alias("current_offset")
    )
    group_topics = commits.select("group_id", "topic").distinct()
    uncommitted = group_topics.join(ends.select("topic", "partition"), "topic")
    keys = current.select("group_id", "topic", "partition").unionByName(uncommitted).distinct()
    return (
        keys.join(current, ["group_id", "topic", "partition"], "left")
        .join(ends, ["topic", "partition"], "left")
        .select(
            "group_id",
            "topic",
            "partition",
            "current_offset",
            "log_end_offset",
            (F.col("log_end_offset") - F.col("current_offset")).alias("lag"),
        )
    )


def consumer_lag_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lag of every consumer group on the clickstream topic."""
    return consumer_lag(click_log(spark, tables_dir), table(spark, tables_dir, "offset_commits"))


CONSUMER_LAG_REPORT_SQL = """
WITH ends AS (SELECT topic, "partition", max("offset") + 1 AS log_end_offset FROM click_log GROUP BY ALL),
cur AS (
  SELECT group_id, topic, "partition", arg_max(committed_offset, (committed_at, committed_offset)) AS current_offset
  FROM offset_commits GROUP BY ALL
),
keys AS (
  SELECT group_id, topic, "partition" FROM cur
  UNION SELECT g.group_id, g.topic, e."partition" FROM (SELECT DISTINCT group_id, topic FROM offset_commits) g JOIN ends e USING (topic)
)
SELECT k.group_id, k.topic, k."partition", c.current_offset, e.log_end_offset, e.log_end_offset - c.current_offset AS lag
FROM keys k LEFT JOIN cur c USING (group_id, topic, "partition") LEFT JOIN ends e USING (topic, "partition")
"""


def lag_history(log_df: DataFrame, commits: DataFrame) -> DataFrame:
    """Lag at every commit: the log end at the commit's time minus its offset.

    An as-of join without pairing rows: records and commits are merged into
    one time order per partition, and each commit takes the largest record
    offset at or before its time (records first on equal times).  The merge
    runs on the range-split operator, so a busy partition is never read by a
    single task.
    """
    records = distinct_records(log_df.select("topic", "partition", "offset", "timestamp")).select(
        "topic", "partition", F.col("timestamp").alias("at"), F.lit(0).alias("_kind"), F.col("offset").alias("_offset"),
        F.lit(None).cast("string").alias("group_id"), F.lit(None).cast("bigint").alias("committed_offset"),
    )
    marks = commits.select("group_id", "topic", "partition", "committed_offset", "committed_at").distinct().select(
        "topic", "partition", F.col("committed_at").alias("at"), F.lit(1).alias("_kind"), F.lit(None).cast("bigint").alias("_offset"),
        "group_id", "committed_offset",
    )
    order = [F.col(c).asc_nulls_first() for c in ["topic", "partition", "at", "_kind", "_offset", "group_id", "committed_offset"]]
    merged = max_before(records.unionByName(marks), ["topic", "partition"], order, "_offset", "_last")
    return merged.where(F.col("_kind") == 1).select(
        "group_id",
        "topic",
        "partition",
        F.col("at").alias("committed_at"),
        "committed_offset",
        (F.col("_last") + 1).alias("log_end_offset"),
        (F.col("_last") + 1 - F.col("committed_offset")).alias("lag"),
    )


def consumer_lag_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lag of every group and partition at each of its commits."""
    return lag_history(click_log(spark, tables_dir), table(spark, tables_dir, "offset_commits"))


CONSUMER_LAG_HISTORY_SQL = """
WITH r AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM click_log),
c AS (SELECT DISTINCT group_id, topic, "partition", committed_offset, committed_at FROM offset_commits)
SELECT c.group_id, c.topic, c."partition", c.committed_at, c.committed_offset,
  (SELECT max(r."offset") + 1 FROM r WHERE r.topic = c.topic AND r."partition" = c."partition" AND r."timestamp" <= c.committed_at) AS log_end_offset,
  (SELECT max(r."offset") + 1 FROM r WHERE r.topic = c.topic AND r."partition" = c."partition" AND r."timestamp" <= c.committed_at)
    - c.committed_offset AS lag
FROM c
"""


def changelog_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of the count changelog that hold an 8-byte count, once each."""
    raw = read_topic(spark, table_path(tables_dir, "count_log"), binary_value=True)
    counts = raw.select("topic", "partition", "offset", "key", bytes_to_long(F.col("value")).alias("count"))
    return distinct_records(counts.where(F.col("count").isNotNull()))


def changelog_gauge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each key's latest count (highest offset) as a ``traffic.`` gauge; never a sum."""
    counts = changelog_counts(spark, tables_dir)
    latest = counts.groupBy("key").agg(F.max_by("count", F.struct("offset", "partition")).alias("value"))
    return latest.select(metric_name(F.col("key")).alias("metric"), "value")


_COUNTS_SQL = """
counts AS (
  SELECT DISTINCT topic, "partition", "offset", key,
    CASE WHEN octet_length(value) = 8 THEN CAST(
      CAST(('0x' || hex(value))::UBIGINT AS HUGEINT)
      - CASE WHEN ('0x' || hex(value))::UBIGINT >= 9223372036854775808::UBIGINT THEN 18446744073709551616::HUGEINT ELSE 0 END
    AS BIGINT)
    END AS count
  FROM count_log WHERE value IS NOT NULL AND octet_length(value) = 8
)
"""

CHANGELOG_GAUGE_SQL = f"""
WITH {_COUNTS_SQL}
SELECT 'traffic.' || replace(key, '.', '_') AS metric, arg_max(count, ("offset", "partition")) AS value FROM counts GROUP BY key
"""


def changelog_deltas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cumulative counts turned into increments per key, in offset order."""
    counts = changelog_counts(spark, tables_dir)
    order = [F.col("key").asc_nulls_first(), F.col("offset").asc(), F.col("partition").asc()]
    prev = previous_value(counts, ["key"], order, "count", "_prev")
    return prev.select("key", "partition", "offset", "count", (F.col("count") - F.coalesce("_prev", F.lit(0))).alias("delta"))


CHANGELOG_DELTAS_SQL = f"""
WITH {_COUNTS_SQL}
SELECT key, "partition", "offset", count,
  count - COALESCE(lag(count) OVER (PARTITION BY key ORDER BY "offset", "partition"), 0) AS delta FROM counts
"""


def late_records(log_df: DataFrame, size: str = "10 seconds", grace_seconds: float = 0.0, earlier: DataFrame | None = None) -> DataFrame:
    """Mark records that arrive after their tumbling window closed.

    Per partition, in offset order, the stream time before a record is the
    largest envelope time of the records before it.  A record is late when
    its window end plus the grace is at or before that stream time.
    ``earlier`` has the stream times (topic, partition, stream_time) that records before these ones left.
    """
    ids = distinct_records(log_df.select("topic", "partition", "offset", "timestamp"))
    order = [F.col("topic").asc_nulls_first(), F.col("partition").asc_nulls_first(), F.col("offset").asc()]
    seen = max_before(ids, ["topic", "partition"], order, "timestamp", "_stream_time")
    if earlier is not None:
        e = F.broadcast(earlier.select(F.struct("topic", "partition").alias("_of"), "stream_time"))
        seen = seen.join(e, F.struct("topic", "partition") == F.col("_of"), "left").withColumn("_stream_time", F.greatest("_stream_time", "stream_time"))
    w = F.window("timestamp", size)
    closes = w.end + F.expr(f"make_dt_interval(0, 0, 0, {float(grace_seconds)})")
    return seen.select(
        "topic",
        "partition",
        "offset",
        "timestamp",
        w.start.alias("window_start"),
        w.end.alias("window_end"),
        F.coalesce(closes <= F.col("_stream_time"), F.lit(False)).alias("late"),
    )


def late_record_split(
    spark: SparkSession, tables_dir: str, size: str = "10 seconds", grace_seconds: float = 0.0, outputs: str | None = None
) -> DataFrame:
    """Every record with its window and whether it arrived after the window closed.

    The on-time and the late records are also delivered as two outputs,
    ``on_time`` and ``late`` under ``outputs`` (by default a new folder under
    the checkpoint root).
    """
    marked = late_records(click_log(spark, tables_dir), size, grace_seconds)
    marked = marked.select("topic", "partition", "offset", "timestamp", "window_start", "window_end", "late")
    on_time, late = split_on_time_and_late(marked)
    base = outputs or new_work_dir(spark, "lateness")
    on_time.write.parquet(f"{base}/on_time")
    late.write.parquet(f"{base}/late")
    return marked.select("partition", "offset", "timestamp", "window_start", "window_end", "late")


def split_on_time_and_late(marked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The on-time and the late records as two outputs."""
    return marked.where(~F.col("late")), marked.where(F.col("late"))


_LATE_SQL = """
WITH r AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM click_log),
s AS (
  SELECT *, max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS st,
    make_timestamptz((epoch_us("timestamp") // 10000000) * 10000000) AS window_start,
    make_timestamptz((epoch_us("timestamp") // 10000000 + 1) * 10000000) AS window_end
  FROM r
)
"""

LATE_RECORD_SPLIT_SQL = f"""
{_LATE_SQL}
SELECT "partition", "offset", "timestamp", window_start, window_end, COALESCE(window_end <= st, FALSE) AS late FROM s
"""


def late_records_by_partition(spark: SparkSession, tables_dir: str, size: str = "10 seconds", grace_seconds: float = 0.0) -> DataFrame:
    """Per partition, records and how many of them arrived after their window closed."""
    marked = late_records(click_log(spark, tables_dir), size, grace_seconds)
    return marked.groupBy("topic", "partition").agg(F.count(F.lit(1)).alias("records"), F.count_if("late").alias("late_records"))


LATE_RECORDS_BY_PARTITION_SQL = f"""
{_LATE_SQL}
SELECT topic, "partition", count(*) AS records, count(*) FILTER (WHERE window_end <= st) AS late_records FROM s GROUP BY ALL
"""
