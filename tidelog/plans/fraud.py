"""Fraud screening: flag click events whose IP has a blocked two-part prefix."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidelog.functions.clicks import ip_prefix, is_blocked_ip
from tidelog.functions.times import utc_day, utc_hour
from tidelog.operators import clicks as ops
from tidelog.operators.ordering import top_n_per_key
from tidelog.operators.udfs import fraud_udf_column
from tidelog.plans.common import CLICKS_CTE_SQL, DUCKDB_FRAUD_FLAG, click_log, table
from tidelog.plans.clickstream import PARSED_COLUMNS
from tidelog.session import new_work_dir
from tidelog.sources.sinks import keep_report


def flagged_events(spark: SparkSession, tables_dir: str, prefixes: list[str] | None = None) -> DataFrame:
    """Parsed events whose IP carries a blocked prefix."""
    c = ops.clicks(click_log(spark, tables_dir), envelope=["key"], barrier=True)
    return c.where(is_blocked_ip(F.col("ip"), prefixes)).select(*PARSED_COLUMNS)


def fraud_batch_report(spark: SparkSession, tables_dir: str, show: bool = True, target: str | None = None) -> DataFrame:
    """Total and flagged record counts in one pass.

    All flagged events are written with their parsed fields to ``target`` (by default
    a new folder under the checkpoint root); the console shows the first of them.
    """
    flagged = keep_report(flagged_events(spark, tables_dir), target or new_work_dir(spark, "flagged"))
    if show:
        flagged.show(20, truncate=False)
    c = ops.clicks(click_log(spark, tables_dir), fields=["ip"])
    return ops.fraud_summary(c)


FRAUD_BATCH_REPORT_SQL = f"""
WITH {CLICKS_CTE_SQL}
SELECT count(*) AS total_records, count(*) FILTER (WHERE {DUCKDB_FRAUD_FLAG}) AS fraud_records FROM clicks
"""


def fraud_cost_by_domain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and total cost of flagged events per domain."""
    c = ops.clicks(click_log(spark, tables_dir), fields=["ip", "domain", "cost"])
    flagged = is_blocked_ip(F.col("ip"))
    # Conditional aggregation keeps the parse in one place (no filter pushed into it).
    agg = c.groupBy("domain").agg(
        F.count_if(flagged).alias("fraud_events"),
        F.sum(F.when(flagged, F.col("cost"))).cast("bigint").alias("fraud_cost"),
    )
    return agg.where(F.col("fraud_events") > 0)


FRAUD_COST_BY_DOMAIN_SQL = f"""
WITH {CLICKS_CTE_SQL}
SELECT domain, count(*) AS fraud_events, CAST(sum(cost) AS BIGINT) AS fraud_cost
FROM clicks WHERE {DUCKDB_FRAUD_FLAG} GROUP BY domain
"""


def hourly_fraud_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC hour of envelope time, total and flagged events."""
    c = ops.clicks(click_log(spark, tables_dir), envelope=["timestamp"], fields=["ip"])
    return c.groupBy(utc_hour("timestamp").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("total_records"),
        F.count_if(is_blocked_ip(F.col("ip"))).alias("fraud_records"),
    )


HOURLY_FRAUD_COUNTS_SQL = f"""
WITH {CLICKS_CTE_SQL}
SELECT date_trunc('hour', env_ts) AS hour_start, count(*) AS total_records,
  count(*) FILTER (WHERE {DUCKDB_FRAUD_FLAG}) AS fraud_records FROM clicks GROUP BY 1
"""


def blocklist_prefixes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct prefixes of the blocklist table, as stored."""
    return table(spark, tables_dir, "ip_blocklist").select("prefix").where(F.col("prefix").isNotNull()).distinct()


def screen(clicks_df: DataFrame, prefixes: DataFrame, keep_matches: bool) -> DataFrame:
    """Keep (``keep_matches``) or drop events whose IP prefix is in ``prefixes``.

    An equi-join on the two-part prefix: a semi join keeps matches, an anti
    join keeps the rest (null IPs included).  The list is broadcast when its
    measured size allows, and shuffled otherwise.
    """
    events = clicks_df.withColumn("_prefix", ip_prefix(F.col("ip")))
    blocked = prefixes.select(F.col("prefix").alias("_prefix")).distinct()
    how = "left_semi" if keep_matches else "left_anti"
    return events.join(blocked, "_prefix", how).drop("_prefix")


def _screened(spark: SparkSession, tables_dir: str, keep: bool) -> DataFrame:
    c = ops.clicks(click_log(spark, tables_dir), envelope=["key", "value"], fields=["ip"], barrier=True)
    return screen(c, blocklist_prefixes(spark, tables_dir), keep).select("partition", "offset", "key", "value", "ip")


def blocklist_keep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events matching a blocked prefix of the blocklist table."""
    return _screened(spark, tables_dir, True)


def blocklist_drop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events matching no blocked prefix (malformed records and null IPs included)."""
    return _screened(spark, tables_dir, False)


_BLOCKLIST_MATCH = (
    "length(ip) - length(replace(ip, '.', '')) = 3 AND "
    "split_part(ip, '.', 1) || '.' || split_part(ip, '.', 2) IN (SELECT prefix FROM ip_blocklist WHERE prefix IS NOT NULL)"
)

BLOCKLIST_KEEP_SQL = f"""
WITH {CLICKS_CTE_SQL}
SELECT "partition", "offset", key, value, ip FROM clicks WHERE COALESCE({_BLOCKLIST_MATCH}, FALSE)
"""

BLOCKLIST_DROP_SQL = f"""
WITH {CLICKS_CTE_SQL}
SELECT "partition", "offset", key, value, ip FROM clicks WHERE NOT COALESCE({_BLOCKLIST_MATCH}, FALSE)
"""


def udf_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed events kept by the user's Python fraud test (an Arrow-batched UDF)."""
    c = ops.clicks(click_log(spark, tables_dir), envelope=["key"], barrier=True)
    return c.where(fraud_udf_column(F.col("ip"))).select(*PARSED_COLUMNS)


UDF_FILTER_SQL = f"""
WITH {CLICKS_CTE_SQL}
SELECT topic, "partition", "offset", key, "timestamp", ip, "user", action, domain, campaign, cost FROM clicks
WHERE {DUCKDB_FRAUD_FLAG}
"""


def blocklist_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per blocklist prefix: matching events and when they were first and last seen.

    Events are counted per two-part IP prefix first (combined map-side), and
    only that small aggregate meets the blocklist; a listed prefix without
    hits reports 0 events.
    """
    c = ops.clicks(click_log(spark, tables_dir), envelope=["timestamp"], rename={"timestamp": "arrived"}, fields=["ip"], barrier=True)
    per_prefix = (
        c.select(ip_prefix(F.col("ip")).alias("prefix"), "arrived")
        .where(F.col("prefix").isNotNull())
        .groupBy("prefix")
        .agg(F.count(F.lit(1)).alias("events"), F.min("arrived").alias("first_seen"), F.max("arrived").alias("last_seen"))
    )
    listed = blocklist_prefixes(spark, tables_dir)
    return listed.join(per_prefix, "prefix", "left").select(
        "prefix", F.coalesce("events", F.lit(0)).alias("events"), "first_seen", "last_seen"
    )


BLOCKLIST_HITS_SQL = f"""
WITH {CLICKS_CTE_SQL},
hits AS (
  SELECT split_part(ip, '.', 1) || '.' || split_part(ip, '.', 2) AS prefix, env_ts FROM clicks
  WHERE length(ip) - length(replace(ip, '.', '')) = 3
)
SELECT b.prefix, count(h.env_ts) AS events, min(h.env_ts) AS first_seen, max(h.env_ts) AS last_seen
FROM (SELECT DISTINCT prefix FROM ip_blocklist WHERE prefix IS NOT NULL) b LEFT JOIN hits h USING (prefix) GROUP BY b.prefix
"""


def fraud_users(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Per UTC day, the k users with the most flagged events, with their share of all their events.

    Counts are combined per (day, user) before any ranking; the ranking is a
    salted two-phase top-k, so a day with very many users is never ranked in
    one task.
    """
    c = ops.clicks(click_log(spark, tables_dir), envelope=["timestamp"], rename={"timestamp": "arrived"}, fields=["ip", "user"], barrier=True)
    per_user = (
        c.where(F.col("user").isNotNull())
        .groupBy(utc_day("arrived").alias("day"), "user")
        .agg(F.count_if(is_blocked_ip(F.col("ip"))).alias("fraud_events"), F.count(F.lit(1)).alias("events"))
        .where(F.col("fraud_events") > 0)
        .withColumn("fraud_share", F.col("fraud_events") / F.col("events"))
    )
    order = [F.col("fraud_events").desc(), F.col("user").asc()]
    top = top_n_per_key(per_user, ["day"], order, k)
    rank = F.row_number().over(Window.partitionBy("day").orderBy(*order))
    return top.select("day", rank.cast("int").alias("rank"), "user", "fraud_events", "events", "fraud_share")


FRAUD_USERS_SQL = f"""
WITH {CLICKS_CTE_SQL},
u AS (
  SELECT CAST(env_ts AS DATE) AS day, "user", count(*) FILTER (WHERE {DUCKDB_FRAUD_FLAG}) AS fraud_events, count(*) AS events
  FROM clicks WHERE "user" IS NOT NULL GROUP BY 1, 2
)
SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY fraud_events DESC, "user") AS INTEGER) AS rank, "user",
  fraud_events, events, fraud_events / events AS fraud_share
FROM u WHERE fraud_events > 0 QUALIFY rank <= 5
"""
