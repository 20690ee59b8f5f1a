"""Daily totals per ad campaign, kept by a stream that counts each event once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidelog.operators import clicks as ops
from tidelog.plans.common import CLICKS_CTE_SQL
from tidelog.plans.streams import EVERY_3_SECONDS, topic_stream
from tidelog.session import new_work_dir
from tidelog.sources.topics import distinct_records
from tidelog.streaming import sinks
from tidelog.streaming.jobs import run_to_end, start, use_rocksdb_state

DAY_MS = 24 * 60 * 60 * 1000


def user_totals(usable: DataFrame) -> DataFrame:
    """Events, views, clicks and spend per campaign, day and user.

    Records equal in key and value are retries of one event.  A checksum of both stands for it in the state; it takes
    32 bytes however long the value is.
    """
    # The length of the key keeps (ab, c) and (a, bc) apart, and a null key from an empty one.
    both = F.concat(F.coalesce(F.octet_length("key"), F.lit(-1)).cast("string"), F.lit(":"), F.coalesce("key", F.lit("")), "value")
    events = usable.withColumn("event", F.unhex(F.sha2(both, 256))).dropDuplicates(["event"])
    day = F.date_from_unix_date(((F.col("timestamp") - F.pmod("timestamp", F.lit(DAY_MS))) / DAY_MS).cast("int"))
    return events.groupBy("campaign", day.alias("day"), "user").agg(
        F.count("*").alias("events"),
        F.count_if(F.col("action") == "viewed").alias("views"),
        F.count_if(F.col("action") == "clicked").alias("clicks"),
        F.sum("cost").alias("spend"),
    )


def daily_totals(per_user: DataFrame) -> DataFrame:
    """Totals per campaign and day, with the number of users; events without one count in all but that."""
    return per_user.groupBy("campaign", "day").agg(F.sum("events").alias("events"), F.sum("views").alias("views"), F.sum("clicks").alias("clicks"), F.count("user").alias("users"), F.sum("spend").alias("spend"))


def read_totals(spark: SparkSession, work_dir: str) -> DataFrame | None:
    """The totals as of the last finished batch of the job in ``work_dir``; late records correct them."""
    per_user = sinks.read_state(spark, f"{work_dir}/totals", ["campaign", "day", "user"])
    return None if per_user is None else daily_totals(per_user)


def campaign_daily_spend(spark: SparkSession, tables_dir: str, work_dir: str | None = None, trigger: dict | None = None) -> DataFrame | tuple[StreamingQuery, StreamingQuery]:
    """Run the billing job: totals of usable records, and the others with key and value to ``work_dir/quarantine``.

    Both go on where they stopped when started again with the same ``work_dir``.  With a ``trigger`` the two running queries are returned;
    otherwise what is there is drained at the job's own cadence, and the totals are returned.
    """
    base = work_dir or new_work_dir(spark, "billing")
    use_rocksdb_state(spark)
    fields = ["timestamp", "user", "action", "campaign", "cost"]
    c = ops.clicks(topic_stream(spark, tables_dir), envelope=["key", "value"], fields=fields, validity=True, dedupe=False)
    usable = F.col("is_valid") & F.col("timestamp").isNotNull() & F.col("campaign").isNotNull()
    rejected = distinct_records(c.where(~usable)).select("topic", "partition", "offset", "key", "value")
    jobs = [
        (user_totals(c.where(usable)), sinks.batch_writer(f"{base}/totals"), f"{base}/checkpoint-totals", "update", "campaign_totals"),
        (rejected, sinks.batch_writer(f"{base}/quarantine"), f"{base}/checkpoint-quarantine", "append", "campaign_quarantine"),
    ]
    if trigger is not None:
        totals, quarantine = (start(df, sink, checkpoint, mode, trigger, name) for df, sink, checkpoint, mode, name in jobs)
        return totals, quarantine
    for df, sink, checkpoint, mode, name in jobs:
        run_to_end(df, sink, checkpoint, mode, name, EVERY_3_SECONDS)
    return read_totals(spark, base)


CAMPAIGN_DAILY_SPEND_SQL = f"""
WITH {CLICKS_CTE_SQL},
events AS (
  SELECT DISTINCT key, value, campaign, make_timestamp("timestamp" * 1000)::DATE AS day, "user", action, cost
  FROM clicks WHERE is_valid AND "timestamp" IS NOT NULL AND campaign IS NOT NULL
)
SELECT campaign, day, count(*) AS events, count(*) FILTER (WHERE action = 'viewed') AS views, count(*) FILTER (WHERE action = 'clicked') AS clicks,
  count(DISTINCT "user") AS users, sum(cost) AS spend
FROM events GROUP BY campaign, day
"""
