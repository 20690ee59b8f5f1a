"""Ingest jobs that run all the time: following text files that grow, and taking in clicks under watch."""

from __future__ import annotations

import logging
from collections import deque

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener

from tidelog.functions.clicks import CLICK_FIELDS
from tidelog.operators import clicks as ops
from tidelog.plans.common import CLICKS_CTE_SQL
from tidelog.plans.streams import EVERY_3_SECONDS, topic_stream
from tidelog.session import new_work_dir
from tidelog.sources.growing import GrowingFiles
from tidelog.sources.topics import RECORD_ID
from tidelog.streaming import sinks
from tidelog.streaming.jobs import run_to_end, start

log = logging.getLogger(__name__)


def follow_files(spark: SparkSession, folder: str, output: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Publish every line added to the text files under ``folder``, once, and keep running.

    Records have the file's name, the byte at which the line starts, a null key and the line.  Positions are saved in ``checkpoint``; a
    restart reads on from there.  Files may only grow.
    """
    spark.dataSource.register(GrowingFiles)
    lines = spark.readStream.format("growing_files").load(folder)
    records = lines.select("file_name", "byte_position", F.lit(None).cast("string").alias("key"), F.col("value").cast("string"))
    return start(records, sinks.batch_writer(output), checkpoint, "append", trigger or EVERY_3_SECONDS, "growing_files")


class TrafficReport(StreamingQueryListener):
    """Logs each batch's traffic while a job runs, and keeps the latest reports in ``recent``.

    The counts are taken as rows pass by (``DataFrame.observe``), so they cost no second pass.
    """

    def __init__(self, metrics: str, keep: int = 1000):
        self.metrics, self.recent = metrics, deque(maxlen=keep)

    def onQueryStarted(self, event) -> None: ...

    def onQueryIdle(self, event) -> None: ...

    def onQueryTerminated(self, event) -> None: ...

    def onQueryProgress(self, event) -> None:
        progress = event.progress
        found = progress.observedMetrics.get(self.metrics)
        if found is not None and progress.numInputRows:
            report = {"batch": progress.batchId, **found.asDict(), "per_second": progress.processedRowsPerSecond, "processing_ms": progress.durationMs.get("triggerExecution")}
            self.recent.append(report)
            log.info("%s: %s", self.metrics, report)


def spread(batch: DataFrame) -> DataFrame:
    """Rows dealt evenly by record identity, however few files or row groups a batch comes from; only rejected records keep their raw value.

    Copies of a record meet, so removing them needs no further exchange.
    """
    return batch.withColumn("value", F.when(~F.col("is_valid"), F.col("value"))).repartition(*RECORD_ID)


def monitored_click_ingest(
    spark: SparkSession, tables_dir: str, work_dir: str | None = None, trigger: dict | None = None, report: TrafficReport | None = None
) -> DataFrame | StreamingQuery:
    """Store valid records parsed, in ``accepted``, and the others raw, in ``quarantine``; report the traffic meanwhile.

    Each record is stored once, whatever the batches, repeats and restarts.  With a ``trigger`` the running query is returned, and
    ``report`` has to be removed by the caller; otherwise what is there is drained, and the totals per partition are returned.
    """
    base = work_dir or new_work_dir(spark, "click-ingest")
    report = report or TrafficReport("click_ingest")
    c = ops.clicks(topic_stream(spark, tables_dir), envelope=["key", "value", "timestamp"], validity=True, dedupe=False, rename={"timestamp": "arrived"})
    wait = F.unix_millis(F.current_timestamp()) - F.unix_millis("arrived")
    watched = c.observe(
        report.metrics, F.count(F.lit(1)).alias("rows_read"), F.count_if("is_valid").alias("accepted"), F.count_if(~F.col("is_valid")).alias("rejected"), F.avg(wait).alias("wait_ms")
    )
    store = {name: sinks.keyed_insert_writer(f"{base}/{name}", RECORD_ID, ["topic", "partition"], "offset") for name in ("accepted", "quarantine")}
    traffic = sinks.batch_writer(f"{base}/traffic", lambda rows: rows.groupBy("topic", "partition").agg(F.count("*").alias("rows_read"), F.max("offset").alias("offset")))

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = spread(batch).persist()
        try:
            traffic(rows, batch_id)
            store["accepted"](rows.where("is_valid").select(*RECORD_ID, "key", "arrived", *CLICK_FIELDS), batch_id)
            store["quarantine"](rows.where("not is_valid").select(*RECORD_ID, "key", "value", "arrived"), batch_id)
        finally:
            rows.unpersist()

    spark.streams.addListener(report)
    if trigger is not None:
        return start(watched, write, f"{base}/checkpoint", "append", trigger, "click_ingest")
    try:
        run_to_end(watched, write, f"{base}/checkpoint", "append", "click_ingest")
    finally:
        spark.streams.removeListener(report)
    return ingest_totals(spark, base)


def ingest_totals(spark: SparkSession, base: str) -> DataFrame:
    """Rows read and records stored per partition, from the tables of an ingest job."""
    by = ["topic", "partition"]
    read = sinks.read_appended(spark, f"{base}/traffic").groupBy(*by).agg(F.sum("rows_read").alias("rows_read"), (F.max("offset") + 1).alias("next_offset"))
    for table, name in (("accepted", "accepted"), ("quarantine", "rejected")):
        read = read.join(spark.read.parquet(f"{base}/{table}").groupBy(*by).agg(F.count("*").alias(name)), by, "left").fillna(0, [name])
    repeated = (F.col("rows_read") - F.col("accepted") - F.col("rejected")).alias("repeated")
    return read.select(*by, "rows_read", "accepted", "rejected", repeated, "next_offset")


MONITORED_CLICK_INGEST_SQL = f"""
WITH {CLICKS_CTE_SQL},
stored AS (SELECT topic, "partition", count(*) FILTER (WHERE is_valid) AS accepted, count(*) FILTER (WHERE NOT is_valid) AS rejected FROM clicks GROUP BY 1, 2),
read AS (SELECT topic, "partition", count(*) AS rows_read, max("offset") + 1 AS next_offset FROM click_log GROUP BY 1, 2)
SELECT topic, "partition", rows_read, accepted, rejected, rows_read - accepted - rejected AS repeated, next_offset FROM read JOIN stored USING (topic, "partition")
"""
