"""Row changes captured from databases: routing and current state."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelog.operators.compaction import latest_per_key

ROW_KEY = ["db_name", "table_name", "row_id"]


def route(changes: DataFrame, allowed: list[str]) -> DataFrame:
    """Changes of allowed databases, each with its topic ``server.database.table``."""
    kept = changes.where(F.col("db_name").isin(list(allowed)))
    return kept.select(
        F.concat_ws(".", "server", "db_name", "table_name").alias("topic"),
        "position",
        "row_id",
        "op",
        "before",
        "after",
    )


def current_rows(changes: DataFrame) -> DataFrame:
    """Apply changes in log order: the highest-position change per row decides.

    Tombstones (null op) are ignored; a delete removes the row; a snapshot
    read, insert or update makes it present with its ``after`` image.
    """
    events = changes.where(F.col("op").isNotNull()).select(*ROW_KEY, "op", "after", "position")
    latest = latest_per_key(events, ROW_KEY, order="position", tombstone=None)
    return latest.where(F.col("op") != "d").select(*ROW_KEY, F.col("after").alias("row_json"), "position")


def table_columns(rows: DataFrame) -> DataFrame:
    """Row count and sorted distinct top-level field names per captured table."""
    counts = rows.groupBy("db_name", "table_name").agg(F.count(F.lit(1)).alias("row_count"))
    names = (
        rows.select("db_name", "table_name", F.explode(F.json_object_keys("row_json")).alias("name"))
        .distinct()
        .groupBy("db_name", "table_name")
        .agg(F.array_sort(F.collect_list("name")).alias("column_names"))
    )
    return counts.join(names, ["db_name", "table_name"], "left").select(
        "db_name", "table_name", "row_count", F.coalesce("column_names", F.array().cast("array<string>")).alias("column_names")
    )


def as_events(rows: DataFrame) -> DataFrame:
    """Current rows restated as upsert events, so they can be merged with new changes."""
    return rows.select(*ROW_KEY, F.lit("u").alias("op"), F.col("row_json").alias("after"), "position")
