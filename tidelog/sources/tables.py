"""Tables that are merged into: each merge writes the whole new state to a new folder.

A folder counts once Spark has written ``_SUCCESS`` in it, which it does last.  So a merge that
failed half-way leaves the state before it current, and nothing is ever overwritten.  Older folders stay; the
owner of the table decides when to delete them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def _exists(spark: SparkSession, path: str) -> bool:
    return bool(_found(spark, path))


def _found(spark: SparkSession, pattern: str) -> list[str]:
    """Full paths of all files and folders that match ``pattern``."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    found = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(p)
    return [f.getPath().toString() for f in found or []]


def read_current(spark: SparkSession, path: str) -> DataFrame | None:
    """The state after the last complete merge, or None for a new table."""
    complete = _found(spark, f"{path}/merge-*/_SUCCESS")
    return spark.read.parquet(max(complete).rpartition("/")[0]) if complete else None


def merge(
    spark: SparkSession,
    path: str,
    incoming: DataFrame,
    combine: Callable[[DataFrame], DataFrame],
    current_as_input: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Merge ``incoming`` into the table at ``path`` and return the new state.

    ``combine`` turns the current rows and the incoming ones, together, into the new state (for
    an upsert: the latest row per key).  ``current_as_input`` restates current rows in the shape of
    incoming ones when the two differ.
    """
    current, both = read_current(spark, path), incoming
    if current is not None:
        both = (current_as_input(current) if current_as_input else current).unionByName(incoming, allowMissingColumns=True)
    number = max((int(f.rpartition("-")[2]) for f in _found(spark, f"{path}/merge-*")), default=-1) + 1
    folder = f"{path}/merge-{number:09d}"
    combine(both).write.parquet(folder)
    return spark.read.parquet(folder)
