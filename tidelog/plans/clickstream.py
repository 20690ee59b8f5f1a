"""Clickstream reports: parsing, counting and cost statistics per domain."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidelog.functions.clicks import CLICK_FIELDS, action_label
from tidelog.functions.times import utc_hour
from tidelog.operators import clicks as ops
from tidelog.operators.ordering import sequence_numbers
from tidelog.plans.common import CLICKS_CTE_SQL, click_log
from tidelog.session import new_work_dir
from tidelog.sources.topics import RECORD_ID, distinct_records

log = logging.getLogger(__name__)

PARSED_COLUMNS = ["topic", "partition", "offset", "key", "timestamp", "ip", "user", "action", "domain", "campaign", "cost"]


def domain_cost_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Impressions and min / mean / max cost per payload domain."""
    c = ops.clicks(click_log(spark, tables_dir), fields=["domain", "cost"])
    return ops.cost_stats(c)


DOMAIN_COST_STATS_SQL = f"""
WITH {CLICKS_CTE_SQL}
SELECT domain, count(*) AS impressions, min(cost) AS min_cost, avg(cost) AS avg_cost, max(cost) AS max_cost
FROM clicks GROUP BY domain
"""


def parse_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record with its key and the seven parsed payload fields."""
    c = ops.clicks(click_log(spark, tables_dir), envelope=["key"])
    return c.select(*PARSED_COLUMNS)


PARSE_CLICKS_SQL = f"""
WITH {CLICKS_CTE_SQL}
SELECT topic, "partition", "offset", key, "timestamp", ip, "user", action, domain, campaign, cost FROM clicks
"""


def record_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of distinct records of the topic."""
    ids = click_log(spark, tables_dir).select("topic", "partition", "offset").distinct()
    return ids.agg(F.count(F.lit(1)).alias("records"))


RECORD_COUNT_SQL = 'SELECT count(*) AS records FROM (SELECT DISTINCT topic, "partition", "offset" FROM click_log)'


def domain_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid records per payload domain; malformed records are skipped."""
    c = ops.clicks(click_log(spark, tables_dir), fields=["domain"], validity=True)
    return c.where("is_valid").groupBy("domain").agg(F.count(F.lit(1)).alias("events"))


DOMAIN_COUNTS_SQL = f"""
WITH {CLICKS_CTE_SQL}
SELECT domain, count(*) AS events FROM clicks WHERE is_valid GROUP BY domain
"""


def action_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per action, with invalid, null and empty actions as ``unknown``."""
    c = ops.clicks(click_log(spark, tables_dir), fields=["action"], validity=True)
    return ops.action_counts(c)


ACTION_LABEL_SQL = "CASE WHEN is_valid AND action IS NOT NULL AND action <> '' THEN action ELSE 'unknown' END"

ACTION_COUNTS_SQL = f"""
WITH {CLICKS_CTE_SQL}
SELECT {ACTION_LABEL_SQL} AS action, count(*) AS events FROM clicks GROUP BY 1
"""


def domain_action_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``COUNT(action)`` per domain and action."""
    c = ops.clicks(click_log(spark, tables_dir), fields=["domain", "action"])
    return ops.domain_action_counts(c)


DOMAIN_ACTION_COUNTS_SQL = f"""
WITH {CLICKS_CTE_SQL}
SELECT domain, action, count(action) AS events FROM clicks GROUP BY domain, action
"""


def action_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Views, clicks and blocks per domain."""
    c = ops.clicks(click_log(spark, tables_dir), fields=["domain", "action"])
    return ops.action_pivot(c)


ACTION_PIVOT_SQL = f"""
WITH {CLICKS_CTE_SQL}
SELECT domain, count(*) FILTER (WHERE action = 'viewed') AS views,
  count(*) FILTER (WHERE action = 'clicked') AS clicks, count(*) FILTER (WHERE action = 'blocked') AS blocks
FROM clicks GROUP BY domain
"""


def click_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of a domain's valid events that are clicks."""
    c = ops.clicks(click_log(spark, tables_dir), fields=["domain", "action"], validity=True)
    return ops.click_ratio(c.where("is_valid")).select("domain", "clicks", "events", "click_ratio")


CLICK_RATIO_SQL = f"""
WITH {CLICKS_CTE_SQL}
SELECT domain, count(*) FILTER (WHERE action = 'clicked') AS clicks, count(*) AS events,
  (count(*) FILTER (WHERE action = 'clicked'))::DOUBLE / count(*) AS click_ratio
FROM clicks WHERE is_valid GROUP BY domain
"""


def top_click_ratio(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """The k domains with the highest click ratio, ties by domain."""
    c = ops.clicks(click_log(spark, tables_dir), fields=["domain", "action"], validity=True)
    ratios = ops.click_ratio(c.where("is_valid AND domain IS NOT NULL"))
    # A top-k report: the limit is the feature, and Spark runs it as a
    # per-partition top-k followed by a merge of k rows per partition.
    top = ratios.orderBy(F.desc("click_ratio"), F.asc("domain")).limit(k)
    # Ranking the k rows left is a window over at most k rows.
    rank = F.row_number().over(Window.orderBy(F.desc("click_ratio"), F.asc("domain")))
    return top.select(rank.cast("int").alias("rank"), "domain", "clicks", "events", "click_ratio")


TOP_CLICK_RATIO_SQL = f"""
WITH {CLICKS_CTE_SQL},
r AS (
  SELECT domain, count(*) FILTER (WHERE action = 'clicked') AS clicks, count(*) AS events,
    (count(*) FILTER (WHERE action = 'clicked'))::DOUBLE / count(*) AS click_ratio
  FROM clicks WHERE is_valid AND domain IS NOT NULL GROUP BY domain
)
SELECT CAST(row_number() OVER (ORDER BY click_ratio DESC, domain ASC) AS INTEGER) AS rank, domain, clicks, events, click_ratio
FROM r QUALIFY rank <= 3
"""


def ordered_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``COUNT(action)`` per domain and action, sorted by domain then action, nulls first."""
    c = ops.clicks(click_log(spark, tables_dir), fields=["domain", "action"])
    report = ops.domain_action_counts(c)
    order = [F.col("domain").asc_nulls_first(), F.col("action").asc_nulls_first()]
    numbered = sequence_numbers(report, order, out="row_no")
    return numbered.select("row_no", "domain", "action", "events").orderBy("row_no")


ORDERED_REPORT_SQL = f"""
WITH {CLICKS_CTE_SQL},
r AS (SELECT domain, action, count(action) AS events FROM clicks GROUP BY domain, action)
SELECT row_number() OVER (ORDER BY domain ASC NULLS FIRST, action ASC NULLS FIRST) AS row_no, domain, action, events FROM r
"""


def hourly_click_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Click ratio per domain and UTC hour of the envelope time (valid records)."""
    c = ops.clicks(click_log(spark, tables_dir), envelope=["timestamp"], fields=["domain", "action"], validity=True)
    c = c.where("is_valid").withColumn("hour_start", utc_hour("timestamp"))
    return ops.click_ratio(c, by=["domain", "hour_start"]).select("domain", "hour_start", "clicks", "events", "click_ratio")


HOURLY_CLICK_RATIO_SQL = f"""
WITH {CLICKS_CTE_SQL}
SELECT domain, date_trunc('hour', env_ts) AS hour_start, count(*) FILTER (WHERE action = 'clicked') AS clicks,
  count(*) AS events, (count(*) FILTER (WHERE action = 'clicked'))::DOUBLE / count(*) AS click_ratio
FROM clicks WHERE is_valid GROUP BY 1, 2
"""


def window_action_counts(spark: SparkSession, tables_dir: str, size: str = "10 seconds") -> DataFrame:
    """Records per action label in epoch-aligned tumbling windows of envelope time."""
    c = ops.clicks(click_log(spark, tables_dir), envelope=["timestamp"], fields=["action"], validity=True)
    labelled = c.select(action_label(F.col("is_valid"), F.col("action")).alias("action"), F.window("timestamp", size).alias("w"))
    return labelled.groupBy("action", "w").agg(F.count(F.lit(1)).alias("events")).select(
        "action", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "events"
    )


WINDOW_ACTION_COUNTS_SQL = f"""
WITH {CLICKS_CTE_SQL},
l AS (SELECT {ACTION_LABEL_SQL} AS action, epoch_us(env_ts) // 10000000 AS w FROM clicks)
SELECT action, make_timestamptz(w * 10000000) AS window_start, make_timestamptz((w + 1) * 10000000) AS window_end,
  count(*) AS events FROM l GROUP BY action, w
"""


def map_action(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record re-keyed to its action label with a count of one."""
    c = ops.clicks(click_log(spark, tables_dir), fields=["action"], validity=True)
    return c.select("topic", "partition", "offset", action_label(F.col("is_valid"), F.col("action")).alias("action"), F.lit(1).alias("one"))


MAP_ACTION_SQL = f"""
WITH {CLICKS_CTE_SQL}
SELECT topic, "partition", "offset", {ACTION_LABEL_SQL} AS action, 1 AS one FROM clicks
"""


def filter_clicked(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid records whose action is exactly ``clicked``, envelope unchanged."""
    c = ops.clicks(click_log(spark, tables_dir), envelope=["key", "value", "timestamp"], fields=["action"], validity=True)
    return c.where(F.col("is_valid") & (F.col("action") == "clicked")).select("key", "value", "topic", "partition", "offset", "timestamp")


FILTER_CLICKED_SQL = f"""
WITH {CLICKS_CTE_SQL}
SELECT key, value, topic, "partition", "offset", env_ts AS "timestamp" FROM clicks WHERE is_valid AND action = 'clicked'
"""


def filter_contains_text(spark: SparkSession, tables_dir: str, text: str = "clicked") -> DataFrame:
    """Records whose raw value contains ``text`` (case-sensitive), envelope unchanged."""
    matching = click_log(spark, tables_dir).where(F.col("value").contains(text))
    return distinct_records(matching)


FILTER_CONTAINS_TEXT_SQL = """
SELECT DISTINCT key, value, topic, "partition", "offset", "timestamp" FROM click_log WHERE contains(value, 'clicked')
"""


def split_malformed(spark: SparkSession, tables_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Every record with ``is_valid``; rejected records go to a quarantine table.

    The quarantine (``quarantine_path``, by default a new folder under the
    checkpoint root) receives each rejected record's raw key and value in its folder
    ``rejected``; valid records go on with their parsed fields in ``valid``.  Both must be new.
    """
    valid, rejected = split_valid_and_rejected(click_log(spark, tables_dir))
    target = quarantine_path or new_work_dir(spark, "quarantine")
    valid.write.parquet(f"{target}/valid")
    rejected.write.parquet(f"{target}/rejected")
    log.info("records split in %s", target)
    sides = [spark.read.parquet(f"{target}/{side}").select(*RECORD_ID, F.lit(side == "valid").alias("is_valid")) for side in ("valid", "rejected")]
    return sides[0].unionAll(sides[1])


SPLIT_MALFORMED_SQL = f"""
WITH {CLICKS_CTE_SQL}
SELECT topic, "partition", "offset", is_valid FROM clicks
"""


def split_valid_and_rejected(log_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Valid records with their parsed fields, and rejected records with raw key and value."""
    c = ops.clicks(log_df, envelope=["key", "value", "timestamp"], rename={"timestamp": "arrived"}, validity=True)
    valid = c.where("is_valid").drop("is_valid", "value")
    rejected = c.where(~F.col("is_valid")).select("topic", "partition", "offset", "key", "value")
    return valid, rejected


def sample_rows(spark: SparkSession, tables_dir: str, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """Each distinct record kept independently with probability ``fraction``.

    A hash of the seed and the record's identity decides, so the same seed gives
    the same rows however the input is stored or partitioned.
    """
    steps = 1 << 30
    chance = F.pmod(F.xxhash64(F.lit(seed), *RECORD_ID), F.lit(steps))
    return distinct_records(click_log(spark, tables_dir).where(chance < int(fraction * steps)))


def sql_view_query(spark: SparkSession, tables_dir: str, view: str = "clickstream_view") -> DataFrame:
    """Register the parsed clickstream as a SQL view and query it with SQL."""
    register_click_view(spark, click_log(spark, tables_dir), view)
    return spark.sql(f"SELECT * FROM {view}")


def register_click_view(spark: SparkSession, log_df: DataFrame, view: str = "clickstream_view") -> DataFrame:
    """Name the parsed clickstream as a temp view.

    The view has ``rowtime`` (envelope time), ``rowkey`` (record key), the
    partition and offset, and the seven payload fields.
    """
    c = ops.clicks(log_df, envelope=["key", "timestamp"], rename={"timestamp": "rowtime", "key": "rowkey"})
    c = c.select("rowtime", "rowkey", "partition", "offset", *CLICK_FIELDS)
    c.createOrReplaceTempView(view)
    return c


SQL_VIEW_QUERY_SQL = f"""
WITH {CLICKS_CTE_SQL}
SELECT env_ts AS rowtime, key AS rowkey, "partition", "offset", "timestamp", ip, "user", action, domain, campaign, cost FROM clicks
"""
