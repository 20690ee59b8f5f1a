"""Topics as tables.

A topic dump holds one row per record read, with the record envelope
``key, value, topic, partition, offset, timestamp``.  Offline the dump is a
Parquet table; on a cluster with the Kafka connector the same envelope comes
from ``format("kafka")`` and the operators do not change.

Record identity is ``(topic, partition, offset)``: a dump can hold the same
record twice (a re-read), and every query counts it once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

RECORD_ID = ["topic", "partition", "offset"]

ENVELOPE = ["key", "value", "topic", "partition", "offset", "timestamp"]

ENVELOPE_SCHEMA = StructType(
    [
        StructField("key", StringType()),
        StructField("value", StringType()),
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("timestamp", TimestampType()),
    ]
)

BINARY_ENVELOPE_SCHEMA = StructType(
    [StructField("key", StringType()), StructField("value", BinaryType())] + ENVELOPE_SCHEMA.fields[2:]
)


def table_path(tables_dir: str, name: str) -> str:
    """Path of a named Parquet table inside a folder of tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def decode_envelope(log: DataFrame, binary_value: bool = False) -> DataFrame:
    """Key and value as text (unless ``binary_value``), plus the metadata columns."""
    value = F.col("value") if binary_value else F.col("value").cast("string")
    return log.select(
        F.col("key").cast("string").alias("key"),
        value.alias("value"),
        F.col("topic").cast("string").alias("topic"),
        F.col("partition").cast("int").alias("partition"),
        F.col("offset").cast("bigint").alias("offset"),
        F.col("timestamp").cast("timestamp").alias("timestamp"),
    )


def read_topic(spark: SparkSession, path: str, binary_value: bool = False) -> DataFrame:
    """Bounded read of a whole topic dump with its envelope decoded."""
    return decode_envelope(spark.read.parquet(path), binary_value)


def read_kafka_topic(spark: SparkSession, bootstrap_servers: str, topic: str, starting: str = "earliest") -> DataFrame:
    """Bounded read of a live topic through Spark's Kafka connector.

    Needs the ``spark-sql-kafka`` package on the cluster; the result has the
    same envelope as :func:`read_topic`.
    """
    raw = (
        spark.read.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting)
        .load()
    )
    return decode_envelope(raw)


def read_kafka_stream(
    spark: SparkSession, bootstrap_servers: str, topic: str, starting: str = "latest", options: dict[str, str] | None = None
) -> DataFrame:
    """Unbounded read of a live topic through Spark's Kafka connector.

    ``starting`` is ``earliest`` (replay) or ``latest`` (only records that
    arrive after the start), or a JSON object of per-partition offsets for a
    seek; a restart with a checkpoint resumes from saved progress instead.
    Needs the ``spark-sql-kafka`` package on the cluster.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting)
    )
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return decode_envelope(reader.load())


def read_topic_stream(
    spark: SparkSession,
    folder: str,
    file_pattern: str = "*.parquet",
    schema: StructType = ENVELOPE_SCHEMA,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Unbounded read of a topic: every new Parquet file in ``folder`` is new records."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return decode_envelope(reader.parquet(folder), binary_value=isinstance(schema["value"].dataType, BinaryType))


def distinct_records(log: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """One row per record identity; re-read copies of a record collapse.

    Copies are equal in every column (and so in anything computed from
    them), so a plain ``distinct`` over the projected columns is exact.  It
    runs as a hash aggregate with map-side combining; project the columns you
    need before calling it so the shuffle stays narrow.

    A stream keeps the identity of every record in its de-duplication state.
    """
    if log.isStreaming:
        return log.dropDuplicates(RECORD_ID)
    # Hash-partitioning on the identity already clusters equal rows, so the
    # distinct runs without a second exchange and without a map-side
    # pre-aggregation that would find almost nothing to combine.  A fixed
    # ``num_partitions`` keeps adaptive execution from merging the output
    # partitions when the work after the shuffle needs every core.
    if num_partitions:
        return log.repartition(num_partitions, *RECORD_ID).distinct()
    return log.repartition(*RECORD_ID).distinct()


def fetch_records(log: DataFrame, ids: DataFrame) -> DataFrame:
    """The records of ``log`` that ``ids`` (topic, partition, offset) names, each once.

    Choosing on narrow columns first keeps payloads out of sorts and windows.
    """
    return log.join(ids, RECORD_ID, "left_semi").select(*log.columns).distinct()


def seek(log: DataFrame, partition: int, offset: int, topic: str | None = None) -> DataFrame:
    """Records of one partition from an offset onward, inclusive (pushed to the scan)."""
    cond = (F.col("partition") == F.lit(partition)) & (F.col("offset") >= F.lit(offset))
    if topic is not None:
        cond = cond & (F.col("topic") == F.lit(topic))
    return log.where(cond)


def filter_from_positions(log: DataFrame, positions: DataFrame) -> DataFrame:
    """Records at or after a start position per ``(topic, partition)``.

    ``positions`` has ``topic, partition, start_offset`` (one row per topic
    partition; mark it for broadcast after checking its size).  Partitions
    without a position are read whole.
    """
    pos = positions.select("topic", "partition", "start_offset")
    joined = log.join(pos, ["topic", "partition"], "left")
    return joined.where(F.col("start_offset").isNull() | (F.col("offset") >= F.col("start_offset"))).select(*log.columns)
