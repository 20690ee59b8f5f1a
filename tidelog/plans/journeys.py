"""What users do over time: their sessions, the views that led to clicks, and who they were at the time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidelog.functions.objects import with_object_fields
from tidelog.operators import clicks as ops
from tidelog.operators.asof import with_best_before
from tidelog.plans.common import CLICKS_CTE_SQL, click_log, table
from tidelog.sources.topics import RECORD_ID

SESSION_GAP_MS = 30 * 60 * 1000


def sessions(events: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Sessions of ``events`` (user, timestamp in milliseconds, action): a pause of ``gap_ms`` or more ends one.

    Events less than a gap apart share a session, so all of a user's events in one slot of that width do.  They are counted
    per slot first, and only slots are put in order.  A user has few of them, however busy.
    """
    slot = F.col("timestamp") - F.pmod("timestamp", F.lit(gap_ms))
    slots = events.groupBy("user", slot.alias("slot")).agg(
        F.min("timestamp").alias("first"),
        F.max("timestamp").alias("last"),
        F.count("*").alias("events"),
        F.count_if(F.col("action") == "clicked").alias("clicks"),
    )
    by_time = Window.partitionBy("user").orderBy("slot")
    paused = F.coalesce(F.col("first") - F.lag("last").over(by_time) >= gap_ms, F.lit(True))
    numbered = slots.withColumn("starts", paused.cast("int")).withColumn("session", F.sum("starts").over(by_time))
    return numbered.groupBy("user", "session").agg(
        F.timestamp_millis(F.min("first")).alias("session_start"),
        F.timestamp_millis(F.max("last")).alias("session_end"),
        F.sum("events").alias("events"),
        F.sum("clicks").alias("clicks"),
    ).drop("session")


def session_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events and clicks of every user session, cut by half an hour without events."""
    c = ops.clicks(click_log(spark, tables_dir), fields=["timestamp", "user", "action"], validity=True)
    return sessions(c.where("is_valid and user is not null and timestamp is not null"))


SESSION_CLICKS_SQL = f"""
WITH {CLICKS_CTE_SQL},
known AS (SELECT "user", "timestamp" AS ts, action FROM clicks WHERE is_valid AND "user" IS NOT NULL AND "timestamp" IS NOT NULL),
gaps AS (SELECT *, CASE WHEN ts - lag(ts) OVER (PARTITION BY "user" ORDER BY ts) < {SESSION_GAP_MS} THEN 0 ELSE 1 END AS starts FROM known),
numbered AS (SELECT *, sum(starts) OVER (PARTITION BY "user" ORDER BY ts ROWS UNBOUNDED PRECEDING) AS n FROM gaps)
SELECT "user", make_timestamp(min(ts) * 1000) AS session_start, make_timestamp(max(ts) * 1000) AS session_end,
  count(*) AS events, count(*) FILTER (WHERE action = 'clicked') AS clicks
FROM numbered GROUP BY "user", n
"""


def click_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every click with the latest view of the same campaign by the same user before it, and the time between."""
    c = ops.clicks(click_log(spark, tables_dir), fields=["timestamp", "user", "action", "campaign"], validity=True)
    known = c.where("is_valid and user is not null and campaign is not null and timestamp is not null and action in ('clicked', 'viewed')")
    view = F.struct("timestamp", "partition", "offset")
    found = with_best_before(known.where("action = 'clicked'"), known.where("action = 'viewed'"), ["user", "campaign"], "timestamp", "timestamp", view, "view")
    delay = (F.col("timestamp") - F.col("view.timestamp")).alias("delay_ms")
    return found.select("partition", "offset", "user", "campaign", F.col("view.partition").alias("view_partition"), F.col("view.offset").alias("view_offset"), delay)


CLICK_ATTRIBUTION_SQL = f"""
WITH {CLICKS_CTE_SQL},
known AS (SELECT * FROM clicks WHERE is_valid AND "user" IS NOT NULL AND campaign IS NOT NULL AND "timestamp" IS NOT NULL)
SELECT c."partition", c."offset", c."user", c.campaign, v."partition" AS view_partition, v."offset" AS view_offset,
  c."timestamp" - v."timestamp" AS delay_ms
FROM (SELECT * FROM known WHERE action = 'clicked') c
LEFT JOIN (SELECT * FROM known WHERE action = 'viewed') v
  ON v."user" = c."user" AND v.campaign = c.campaign AND v."timestamp" <= c."timestamp"
QUALIFY row_number() OVER (PARTITION BY c.topic, c."partition", c."offset"
  ORDER BY v."timestamp" DESC NULLS LAST, v."partition" DESC, v."offset" DESC) = 1
"""


def profile_enriched_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid event with its user's tier and region as they were when it arrived.

    Of the profile updates that had arrived by then, the one furthest on in the log counts.
    """
    c = ops.clicks(click_log(spark, tables_dir), envelope=["timestamp"], fields=["user", "action", "cost"], validity=True, rename={"timestamp": "arrived"})
    updates = with_object_fields(table(spark, tables_dir, "update_log"), "value", {"tier": "string", "region": "string"})
    profile = F.struct("offset", "partition", "tier", "region")
    found = with_best_before(c.where("is_valid"), updates.withColumnRenamed("key", "user").where("user is not null"), ["user"], "arrived", "timestamp", profile, "profile")
    return found.select(*RECORD_ID, "user", "action", "cost", "profile.tier", "profile.region")


PROFILE_ENRICHED_CLICKS_SQL = f"""
WITH {CLICKS_CTE_SQL},
updates AS (
  SELECT DISTINCT key, "partition", "offset", "timestamp", CASE WHEN json_type(TRY_CAST(value AS JSON)) = 'OBJECT' THEN TRY_CAST(value AS JSON) END AS j
  FROM update_log
)
SELECT c.topic, c."partition", c."offset", c."user", c.action, c.cost,
  CASE WHEN json_type(u.j, '$.tier') = 'VARCHAR' THEN json_extract_string(u.j, '$.tier') END AS tier,
  CASE WHEN json_type(u.j, '$.region') = 'VARCHAR' THEN json_extract_string(u.j, '$.region') END AS region
FROM (SELECT * FROM clicks WHERE is_valid) c
LEFT JOIN updates u ON u.key = c."user" AND u."timestamp" <= c.env_ts
QUALIFY row_number() OVER (PARTITION BY c.topic, c."partition", c."offset" ORDER BY u."offset" DESC NULLS LAST, u."partition" DESC) = 1
"""
