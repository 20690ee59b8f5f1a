"""Starting and draining streaming queries.

A job is a streaming DataFrame, a sink function for ``foreachBatch`` and a
checkpoint folder.  In production it runs with a processing-time trigger;
``availableNow`` drains what is there and stops, which is how a job is
replayed or caught up.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

# State of unbounded aggregations and de-duplication lives on disk.
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB unless the session chose a provider."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB_PROVIDER)


def start(
    df: DataFrame,
    sink: Callable[[DataFrame, int], None],
    checkpoint: str,
    mode: str = "update",
    trigger: dict | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Start ``df`` into a ``foreachBatch`` sink with a checkpoint.

    ``trigger`` is passed to ``DataStreamWriter.trigger`` (for example
    ``{"processingTime": "3 seconds"}``); by default the query drains the
    available input and stops.
    """
    writer = df.writeStream.outputMode(mode).foreachBatch(sink).option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    if name:
        writer = writer.queryName(name)
    return writer.start()


def run_to_end(
    df: DataFrame,
    sink: Callable[[DataFrame, int], None],
    checkpoint: str,
    mode: str = "update",
    name: str | None = None,
    cadence: dict | None = None,
) -> None:
    """Drain the available input through the job and wait for it to stop; with ``cadence``, on that trigger."""
    q = start(df, sink, checkpoint, mode, cadence, name)
    if cadence:
        try:
            q.processAllAvailable()
        finally:
            q.stop()
    else:
        q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))


def start_foreach(
    df: DataFrame, action: Callable[[object], None], checkpoint: str, trigger: dict | None = None, name: str | None = None
) -> StreamingQuery:
    """Run a side effect for every row of a stream on the executors.

    ``action`` is called once per row (``writeStream.foreach``); after a
    failure a batch may be replayed, so the effect should be idempotent.
    """
    writer = df.writeStream.foreach(action).option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    if name:
        writer = writer.queryName(name)
    return writer.start()
