"""Writing records out: topics, routed change events and compressed dumps.

Offline a topic is a Parquet folder that is only ever appended to; on a
cluster with the Kafka connector the same call writes to a broker topic and
passes the producer settings (``kafka.acks``, ``kafka.retries``, ...) through.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

log = logging.getLogger(__name__)


def publish(df: DataFrame, target: str, fmt: str = "parquet", options: dict[str, str] | None = None) -> None:
    """Append keyed records (``key``, ``value`` and any extra columns) to a topic.

    With ``fmt="kafka"`` ``target`` is the topic name and ``options`` must hold
    ``kafka.bootstrap.servers``; producer settings are passed unchanged.  For
    a file topic the producer settings do not apply and are only logged.
    """
    options = dict(options or {})
    if fmt == "kafka":
        writer = df.select(F.col("key").cast("string"), F.col("value")).write.format("kafka").option("topic", target)
        for k, v in options.items():
            writer = writer.option(k, v)
        writer.save()
        return
    producer = {k: v for k, v in options.items() if k.startswith("kafka.")}
    if producer:
        log.info("file topic %s: producer settings %s do not apply", target, producer)
    writer = df.write.mode("append").format(fmt)
    for k, v in options.items():
        if not k.startswith("kafka."):
            writer = writer.option(k, v)
    writer.save(target)


def read_published(spark: SparkSession, target: str, fmt: str = "parquet") -> DataFrame:
    """Everything appended to a file topic so far."""
    return spark.read.format(fmt).load(target)


def keep_report(rows: DataFrame, path: str) -> DataFrame:
    """``rows`` after they were written whole to the new folder ``path``, as read from it."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_routed(df: DataFrame, target: str, topic_col: str = "topic") -> None:
    """Write each row under the folder of its topic (``target/topic=<name>``); ``target`` must be new."""
    df.write.partitionBy(topic_col).parquet(target)
