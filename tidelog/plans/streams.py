"""Streaming jobs over the clickstream and keyed topics.

Every job reads its topic as a stream of Parquet files, keeps progress and
state in a checkpoint folder and writes through an idempotent
``foreachBatch`` sink.  Called with a ``trigger`` (the jobs' own cadence is
``{"processingTime": "3 seconds"}``) a function starts the job and returns
the running query; called without one it drains the input available now,
stops, and returns the result the sink holds, which is how a job is
replayed, caught up or checked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidelog.functions.binary import bytes_to_long, long_to_bytes
from tidelog.functions.clicks import action_label, is_blocked_ip, may_hold_prefix, metric_name
from tidelog.operators import clicks as ops
from tidelog.plans.clickstream import ACTION_COUNTS_SQL, DOMAIN_COST_STATS_SQL, PARSE_CLICKS_SQL, PARSED_COLUMNS
from tidelog.plans.common import CLICKS_CTE_SQL, DUCKDB_FRAUD_FLAG
from tidelog.plans.fraud import BLOCKLIST_KEEP_SQL, blocklist_prefixes, screen
from tidelog.plans.logs import LATE_RECORD_SPLIT_SQL, LOG_COMPACTION_SQL, late_records
from tidelog.session import new_work_dir
from tidelog.sources.files import number_lines, relative_name
from tidelog.sources.topics import ENVELOPE_SCHEMA, distinct_records, read_topic_stream
from tidelog.streaming import sinks
from tidelog.streaming.jobs import run_to_end, start, use_rocksdb_state

# Cadence of the live jobs.
EVERY_3_SECONDS = {"processingTime": "3 seconds"}


def topic_stream(spark: SparkSession, tables_dir: str, name: str = "click_log", max_files_per_trigger: int | None = None) -> DataFrame:
    """A topic table read as a stream: each new Parquet file is new records.

    The table is one file, a folder of files, or several of either whose names go on after a hyphen.
    """
    return read_topic_stream(spark, f"{tables_dir}/{name}{{,-*}}.parquet", "*.parquet", ENVELOPE_SCHEMA, max_files_per_trigger)


def _job(
    spark: SparkSession,
    df: DataFrame,
    purpose: str,
    mode: str,
    read,
    work_dir: str | None,
    trigger: dict | None,
    name: str | None = None,
    transform=None,
    output: str = "out",
    cadence: dict | None = None,
) -> DataFrame | StreamingQuery:
    """Run ``df`` into a batch-keyed sink under ``work_dir`` (a new folder by default).

    With a trigger the started query is returned; otherwise the available
    input is drained, at ``cadence`` if the job has one, and ``read`` turns the sink back into a table.
    """
    base = work_dir or new_work_dir(spark, purpose)
    out, checkpoint = f"{base}/{output}", f"{base}/checkpoint"
    use_rocksdb_state(spark)
    sink = sinks.batch_writer(out, transform)
    if trigger is not None:
        return start(df, sink, checkpoint, mode, trigger, name)
    run_to_end(df, sink, checkpoint, mode, name, cadence)
    result = read(spark, out)
    if result is None:
        schema = transform(df).schema if transform else df.schema
        return spark.createDataFrame([], schema)
    return result


def clickstream_stream_report(
    spark: SparkSession, tables_dir: str, mode: str = "complete", work_dir: str | None = None, trigger: dict | None = None
) -> DataFrame | StreamingQuery:
    """Live impressions and cost statistics per domain, in complete or update mode."""
    c = ops.clicks(topic_stream(spark, tables_dir), fields=["domain", "cost"])
    stats = ops.cost_stats(c)
    read = sinks.read_complete if mode == "complete" else (lambda s, p: sinks.read_state(s, p, ["domain"]))
    return _job(spark, stats, "stream-report", mode, read, work_dir, trigger, name="clickstream_report", cadence=EVERY_3_SECONDS)


def stream_parse(spark: SparkSession, tables_dir: str, work_dir: str | None = None, trigger: dict | None = None) -> DataFrame | StreamingQuery:
    """Stateless parse of every record, appended once as it arrives."""
    c = ops.clicks(topic_stream(spark, tables_dir), envelope=["key"]).select(*PARSED_COLUMNS)
    return _job(spark, c, "stream-parse", "append", sinks.read_appended, work_dir, trigger, name="clickstream_parse", cadence=EVERY_3_SECONDS)


def stream_action_counts(spark: SparkSession, tables_dir: str, work_dir: str | None = None, trigger: dict | None = None) -> DataFrame | StreamingQuery:
    """Running count per action label, emitted as updates."""
    c = ops.clicks(topic_stream(spark, tables_dir), fields=["action"], validity=True)
    counts = ops.action_counts(c)
    return _job(spark, counts, "stream-actions", "update", lambda s, p: sinks.read_state(s, p, ["action"]), work_dir, trigger)


def stream_tumbling_counts(
    spark: SparkSession, tables_dir: str, size: str = "10 seconds", work_dir: str | None = None, trigger: dict | None = None
) -> DataFrame | StreamingQuery:
    """Count per action label in tumbling windows of envelope time, with no grace.

    The watermark trails the largest time seen by zero seconds: a record
    whose window has closed by the time its batch runs is dropped, and
    window state is evicted as time passes.  Re-read copies are removed with
    the window in the key, so that their state lives as long as the window.
    """
    stream = topic_stream(spark, tables_dir).withWatermark("timestamp", "0 seconds")
    stream = stream.withColumn("w", F.window("timestamp", size)).dropDuplicates(["topic", "partition", "offset", "w"])
    c = ops.clicks(stream, envelope=["w"], fields=["action"], validity=True, dedupe=False)
    labelled = c.select(action_label(F.col("is_valid"), F.col("action")).alias("action"), "w")
    counts = labelled.groupBy("action", "w").agg(F.count(F.lit(1)).alias("events")).select(
        "action", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "events"
    )
    return _job(spark, counts, "stream-windows", "update", lambda s, p: sinks.read_state(s, p, ["action", "window_start"]), work_dir, trigger)


def stream_events_per_minute(spark: SparkSession, tables_dir: str, work_dir: str | None = None, trigger: dict | None = None) -> DataFrame | StreamingQuery:
    """Records per one-minute window of envelope time, late ones included."""
    ids = distinct_records(topic_stream(spark, tables_dir).select("topic", "partition", "offset", "timestamp"))
    counts = ids.groupBy(F.window("timestamp", "1 minute").alias("w")).agg(F.count(F.lit(1)).alias("events"))
    counts = counts.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "events")
    return _job(spark, counts, "stream-minutes", "update", lambda s, p: sinks.read_state(s, p, ["window_start"]), work_dir, trigger)


def fraud_stream_alerts(
    spark: SparkSession, tables_dir: str, prefixes: list[str] | None = None, work_dir: str | None = None, trigger: dict | None = None
) -> DataFrame | StreamingQuery:
    """Every event whose IP has the blocked prefix 4.4, emitted as it arrives.

    Copies of a record are equal, so only flagged ones need to be remembered.
    """
    prefixes = prefixes or ["4.4"]
    candidates = topic_stream(spark, tables_dir).where(may_hold_prefix(F.col("value"), prefixes))
    c = ops.clicks(candidates, envelope=["key"], dedupe=False, barrier=True)
    flagged = distinct_records(c.where(is_blocked_ip(F.col("ip"), prefixes))).select(*PARSED_COLUMNS)
    return _job(spark, flagged, "fraud-alerts", "append", sinks.read_appended, work_dir, trigger, name="fraud_alerts", cadence=EVERY_3_SECONDS)


def stream_blocklist_alerts(spark: SparkSession, tables_dir: str, work_dir: str | None = None, trigger: dict | None = None) -> DataFrame | StreamingQuery:
    """Events matching the blocklist table, screened as they arrive.

    The blocklist is a table, read again for every micro-batch, so prefixes
    added while the stream runs apply from the next batch on.
    """
    c = ops.clicks(topic_stream(spark, tables_dir), envelope=["key", "value"], fields=["ip"])

    def hits(batch: DataFrame) -> DataFrame:
        listed = blocklist_prefixes(batch.sparkSession, tables_dir)
        return screen(batch, listed, keep_matches=True).select("partition", "offset", "key", "value", "ip")

    return _job(spark, c, "blocklist-alerts", "append", sinks.read_appended, work_dir, trigger, name="blocklist_alerts", transform=hits)


def fraud_detection_app(spark: SparkSession, tables_dir: str, work_dir: str | None = None, trigger: dict | None = None) -> DataFrame | StreamingQuery:
    """Forward every valid flagged record, key and value unchanged, to the ``fraud`` topic."""
    c = ops.clicks(topic_stream(spark, tables_dir), envelope=["key", "value"], fields=["ip"], validity=True, dedupe=False)
    flagged = distinct_records(c.where(F.col("is_valid") & is_blocked_ip(F.col("ip")))).select(
        F.col("partition").alias("source_partition"), F.col("offset").alias("source_offset"), "key", "value"
    )
    return _job(spark, flagged, "fraud", "append", sinks.read_appended, work_dir, trigger, name="fraud", output="fraud")


def sql_stream_domain_table(spark: SparkSession, tables_dir: str, work_dir: str | None = None, trigger: dict | None = None) -> DataFrame | StreamingQuery:
    """A named SQL stream over the topic and a count table per domain built by SQL."""
    c = ops.clicks(topic_stream(spark, tables_dir), envelope=["key", "timestamp"], rename={"timestamp": "rowtime", "key": "rowkey"})
    c.createOrReplaceTempView("clickstream_stream")
    table = spark.sql("SELECT domain, COUNT(*) AS events FROM clickstream_stream WHERE domain IS NOT NULL GROUP BY domain")
    return _job(spark, table, "sql-domains", "update", lambda s, p: sinks.read_state(s, p, ["domain"]), work_dir, trigger, name="domain_table")


def stream_domain_counts(spark: SparkSession, tables_dir: str, work_dir: str | None = None, trigger: dict | None = None) -> DataFrame | StreamingQuery:
    """Valid records per payload domain, maintained in complete mode (malformed records skipped)."""
    c = ops.clicks(topic_stream(spark, tables_dir), fields=["domain"], validity=True)
    counts = c.groupBy("domain").agg(F.count_if("is_valid").alias("events"))
    table = counts.where(F.col("events") > 0)
    return _job(spark, table, "domain-counts", "complete", sinks.read_complete, work_dir, trigger, name="domain_counts")


def _valid_domain_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = ops.clicks(topic_stream(spark, tables_dir), fields=["domain"], validity=True)
    return c.where(F.col("is_valid") & F.col("domain").isNotNull()).groupBy("domain").agg(F.count(F.lit(1)).alias("count"))


def _as_count_record(batch: DataFrame) -> DataFrame:
    return batch.select(F.col("domain").alias("key"), long_to_bytes(F.col("count")).alias("value"))


def publish_counts(spark: SparkSession, tables_dir: str, work_dir: str | None = None, trigger: dict | None = None) -> DataFrame | StreamingQuery:
    """Running per-domain counts published as changelog records (text key, 8-byte count)."""
    counts = _valid_domain_counts(spark, tables_dir)
    return _job(spark, counts, "counts", "update", lambda s, p: sinks.read_state(s, p, ["key"]), work_dir, trigger, transform=_as_count_record)


def traffic_gauge_reporter(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Two checkpointed stages: publish per-domain counts, then read them back as gauges.

    Stage two reads the changelog written by stage one as its own stream and
    keeps each key's latest count (by publication order), never a sum.
    """
    base = work_dir or new_work_dir(spark, "gauges")
    use_rocksdb_state(spark)
    changelog = f"{base}/changelog"
    run_to_end(_valid_domain_counts(spark, tables_dir), sinks.batch_writer(changelog, _as_count_record), f"{base}/stage1", "update")
    schema = "key string, value binary, batch_id bigint"
    records = spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(changelog)
    gauges = records.groupBy("key").agg(F.max_by(bytes_to_long(F.col("value")), F.col("batch_id")).alias("value"))
    gauges = gauges.select(metric_name(F.col("key")).alias("metric"), "value")
    run_to_end(gauges, sinks.batch_writer(f"{base}/gauges"), f"{base}/stage2", "update")
    state = sinks.read_state(spark, f"{base}/gauges", ["metric"])
    return state if state is not None else spark.createDataFrame([], "metric string, value bigint")


def stream_latest_per_key(spark: SparkSession, tables_dir: str, work_dir: str | None = None, trigger: dict | None = None) -> DataFrame | StreamingQuery:
    """Current value of every key of the keyed topic; tombstones delete keys downstream."""
    stream = topic_stream(spark, tables_dir, "update_log")
    cols = ["key", "value", "topic", "partition", "offset", "timestamp"]
    latest = stream.groupBy("topic", "partition", "key").agg(F.max_by(F.struct(*cols), F.col("offset")).alias("r")).select("r.*")
    return _job(
        spark, latest, "latest", "update", lambda s, p: sinks.read_state(s, p, ["topic", "partition", "key"], deleted="value"), work_dir, trigger
    )


def stream_late_records(
    spark: SparkSession, tables_dir: str, size_seconds: int = 10, grace_seconds: int = 0, work_dir: str | None = None, trigger: dict | None = None
) -> DataFrame | StreamingQuery:
    """Records marked late as they stream in, by the per-partition stream-time rule.

    Each micro-batch leaves its partitions' stream times beside the output for
    the batches after it, so the marks match the batch replay
    (``late_record_split``) as long as each partition's records arrive in
    offset order.
    """
    ids = distinct_records(topic_stream(spark, tables_dir).select("topic", "partition", "offset", "timestamp"))
    base = work_dir or new_work_dir(spark, "late-stream")
    latest = lambda rows: rows.groupBy("topic", "partition").agg(F.max("timestamp").alias("stream_time"))

    def mark(rows: DataFrame, earlier: DataFrame | None = None) -> DataFrame:
        marked = late_records(rows, f"{size_seconds} seconds", grace_seconds, earlier)
        return marked.select("partition", "offset", "timestamp", "window_start", "window_end", "late")

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch.persist()
        try:
            sinks.batch_writer(f"{base}/stream-times", latest)(rows, batch_id)
            times = sinks.read_batches(rows.sparkSession, f"{base}/stream-times").where(F.col(sinks.BATCH) < batch_id)
            earlier = times.groupBy("topic", "partition").agg(F.max("stream_time").alias("stream_time"))
            sinks.batch_writer(f"{base}/out", lambda r: mark(r, earlier))(rows, batch_id)
        finally:
            rows.unpersist()

    use_rocksdb_state(spark)
    if trigger is not None:
        return start(ids, write, f"{base}/checkpoint", "append", trigger, "late_records")
    run_to_end(ids, write, f"{base}/checkpoint", "append", "late_records")
    result = sinks.read_appended(spark, f"{base}/out")
    return mark(spark.createDataFrame([], ids.schema)) if result is None else result


def resumable_copy(spark: SparkSession, source_folder: str, output: str, checkpoint: str, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start an incremental copy of a topic folder into ``output``.

    Progress is saved per batch in ``checkpoint``; a restart resumes from it
    and a run without it replays everything.  Beside it, ``<checkpoint>-progress``
    records per topic and partition the largest offset each batch handled.  The sink inserts only records
    whose (topic, partition, offset) is new, so neither a retried batch nor
    a replay nor a repeated record adds copies, and the stream itself needs no memory of what it has read.
    """
    records = read_topic_stream(spark, source_folder, "*.parquet", ENVELOPE_SCHEMA, max_files_per_trigger)
    sink = sinks.keyed_insert_writer(
        output, ["topic", "partition", "offset"], ["topic", "partition"], range_col="offset", progress_path=f"{checkpoint}-progress"
    )
    return start(records, sink, checkpoint, "append", None, "resumable_copy")


def file_lines_connector(spark: SparkSession, folder: str, output: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Publish every line of the text files dropped into ``folder`` as a record.

    Files are picked up as they appear; progress in ``checkpoint`` keeps a
    restart from publishing a file twice.  Lines end at a newline only, so a
    carriage return before it stays in the value.  Each batch numbers the
    lines of its files and writes (file_name, line_no, null key, line)
    records to a folder named by the batch id, so a retried batch replaces
    its own output.
    """
    reader = spark.readStream.format("text").option("recursiveFileLookup", "true").option("lineSep", "\n")
    raw = reader.load(folder).select(
        relative_name(spark, folder).alias("file_name"),
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        "value",
    )

    def publish_batch(batch: DataFrame, batch_id: int) -> None:
        numbered = number_lines(batch.withColumn("_row", F.monotonically_increasing_id()))
        out = numbered.select("file_name", "line_no", F.lit(None).cast("string").alias("key"), "value")
        out.write.mode("overwrite").parquet(f"{output}/batch-{batch_id:012d}")

    q = raw.writeStream.foreachBatch(publish_batch).option("checkpointLocation", checkpoint)
    return q.trigger(**(trigger or {"availableNow": True})).start()


# Final results of the drained jobs, stated over the whole tables.

CLICKSTREAM_STREAM_REPORT_SQL = DOMAIN_COST_STATS_SQL
STREAM_PARSE_SQL = PARSE_CLICKS_SQL
STREAM_ACTION_COUNTS_SQL = ACTION_COUNTS_SQL
STREAM_LATEST_PER_KEY_SQL = LOG_COMPACTION_SQL

STREAM_EVENTS_PER_MINUTE_SQL = """
SELECT make_timestamptz(m * 60000000) AS window_start, make_timestamptz((m + 1) * 60000000) AS window_end, count(*) AS events
FROM (SELECT DISTINCT topic, "partition", "offset", epoch_us("timestamp") // 60000000 AS m FROM click_log) GROUP BY m
"""

FRAUD_STREAM_ALERTS_SQL = f"""
WITH {CLICKS_CTE_SQL}
SELECT topic, "partition", "offset", key, "timestamp", ip, "user", action, domain, campaign, cost FROM clicks
WHERE COALESCE(length(ip) - length(replace(ip, '.', '')) = 3 AND split_part(ip, '.', 1) || '.' || split_part(ip, '.', 2) = '4.4', FALSE)
"""

FRAUD_DETECTION_APP_SQL = f"""
WITH {CLICKS_CTE_SQL}
SELECT "partition" AS source_partition, "offset" AS source_offset, key, value FROM clicks WHERE is_valid AND {DUCKDB_FRAUD_FLAG}
"""

SQL_STREAM_DOMAIN_TABLE_SQL = f"""
WITH {CLICKS_CTE_SQL}
SELECT domain, count(*) AS events FROM clicks WHERE domain IS NOT NULL GROUP BY domain
"""

PUBLISH_COUNTS_SQL = f"""
WITH {CLICKS_CTE_SQL}
SELECT domain AS key, unhex(lpad(hex(count(*)), 16, '0')) AS value FROM clicks WHERE is_valid AND domain IS NOT NULL GROUP BY domain
"""

STREAM_LATE_RECORDS_SQL = LATE_RECORD_SPLIT_SQL
STREAM_BLOCKLIST_ALERTS_SQL = BLOCKLIST_KEEP_SQL

STREAM_DOMAIN_COUNTS_SQL = f"""
WITH {CLICKS_CTE_SQL}
SELECT domain, count(*) AS events FROM clicks WHERE is_valid GROUP BY domain
"""

TRAFFIC_GAUGE_REPORTER_SQL = f"""
WITH {CLICKS_CTE_SQL}
SELECT 'traffic.' || replace(domain, '.', '_') AS metric, count(*) AS value FROM clicks WHERE is_valid AND domain IS NOT NULL GROUP BY domain
"""
