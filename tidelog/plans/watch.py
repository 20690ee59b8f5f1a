"""Watching the clickstream and its consumers: unusual hours, drifting payloads, fraud rings, and waits over any period."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidelog.functions.clicks import CLICK_TYPES, STRICT_JSON, is_blocked_ip, nothing_follows
from tidelog.functions.times import utc_hour
from tidelog.operators import clicks as ops
from tidelog.operators.components import components
from tidelog.operators.distributions import TAIL_PERCENTILES
from tidelog.operators.ordering import reliable_checkpoint
from tidelog.plans.common import CLICKS_CTE_SQL, DUCKDB_FRAUD_FLAG, click_log, table
from tidelog.session import checkpoint_root, new_work_dir
from tidelog.sources import tables
from tidelog.sources.topics import RECORD_ID, distinct_records

LOOKBACK_HOURS = 24
DEVIATIONS = 3


def unusual_hours(counts: DataFrame, lookback: int = LOOKBACK_HOURS, deviations: int = DEVIATIONS) -> DataFrame:
    """Hours of ``counts`` (domain, hour, events; every hour from a domain's first on) far from the ``lookback`` hours before.

    The comparison is made in whole numbers, so an hour exactly at the limit is never an alert.
    """
    before = Window.partitionBy("domain").orderBy("hour").rowsBetween(-lookback, -1)
    whole = lambda c: F.col(c).cast("decimal(19, 0)")
    past = counts.select("*", F.sum(whole("events")).over(before).alias("s"), F.sum(whole("events") * whole("events")).over(before).alias("q"), F.count("*").over(before).alias("hours"))
    spread = F.col("q") * lookback - F.col("s") * F.col("s")  # lookback squared times the variance
    off = whole("events") * lookback - F.col("s")
    return past.where((F.col("hours") == lookback) & (off * off > spread * deviations**2)).select(
        "domain", "hour", "events", (F.col("s").cast("double") / lookback).alias("expected"), (F.sqrt(spread.cast("double")) / lookback).alias("stddev")
    )


def traffic_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours in which a domain had far more or fewer records than in its 24 hours before, silent hours included.

    Records become one count per domain and hour before anything is put in order.
    """
    records = distinct_records(click_log(spark, tables_dir).select(*RECORD_ID, "key", "timestamp"))
    hourly = reliable_checkpoint(records.groupBy(F.col("key").alias("domain"), F.floor(F.unix_seconds("timestamp") / 3600).alias("hour")).count())
    last = F.lit(hourly.agg(F.max("hour")).first()[0]).cast("long")
    every = hourly.where("domain is not null").groupBy("domain").agg(F.explode(F.sequence(F.min("hour"), last)).alias("hour"))
    counts = every.join(hourly, ["domain", "hour"], "left").select("domain", "hour", F.coalesce("count", F.lit(0)).alias("events"))
    return unusual_hours(counts).select("domain", F.timestamp_seconds(F.col("hour") * 3600).alias("hour_start"), "events", "expected", "stddev")


TRAFFIC_ANOMALIES_SQL = """
WITH r AS (SELECT DISTINCT topic, "partition", "offset", key, epoch_us("timestamp") // 3600000000 AS hour FROM click_log),
last AS (SELECT max(hour) AS hour FROM r),
grid AS (SELECT key AS domain, unnest(generate_series(min(hour), (SELECT hour FROM last))) AS hour FROM r WHERE key IS NOT NULL GROUP BY key),
counts AS (SELECT g.domain, g.hour, count(r.key) AS events FROM grid g LEFT JOIN r ON r.key = g.domain AND r.hour = g.hour GROUP BY g.domain, g.hour),
past AS (
  SELECT *, sum(events) OVER w AS s, sum(events * events) OVER w AS q, count(*) OVER w AS n FROM counts
  WINDOW w AS (PARTITION BY domain ORDER BY hour ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING)
)
SELECT domain, make_timestamp((hour * 3600000000)::BIGINT) AS hour_start, events, s / 24 AS expected, sqrt(24 * q - s * s) / 24 AS stddev
FROM past WHERE n = 24 AND (24 * events - s) * (24 * events - s) > 9 * (24 * q - s * s)
"""

DECLARED_KINDS = {f: "string" if t == "string" else "number" for f, t in CLICK_TYPES.items()}


def json_kind(value: Column) -> Column:
    """The JSON type of a VARIANT."""
    name = F.schema_of_variant(value)
    exact = {"STRING": "string", "BOOLEAN": "boolean", "VOID": "null"}
    kind = F.when(name.startswith("OBJECT"), "object").when(name.startswith("ARRAY"), "array")
    for spark_name, json_name in exact.items():
        kind = kind.when(name == spark_name, json_name)
    return F.when(value.isNull(), "null").otherwise(kind.otherwise("number"))


def payload_schema_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every field and JSON type found in the payloads, how often, since when, and whether it is declared so."""
    parsed = F.when(nothing_follows(F.col("value")), F.from_json("value", "map<string, variant>", STRICT_JSON))
    # Only names and types cross the shuffle that removes copies of records, as one text each: in memory, arrays take several times more.
    found = F.array_distinct(F.transform(F.map_keys("_fields"), lambda k: F.struct(k.alias("field"), json_kind(F.element_at("_fields", k)).alias("type"))))
    log = click_log(spark, tables_dir).select(*RECORD_ID, "timestamp", F.explode(F.array(parsed)).alias("_fields"))
    # They compress so well that merging small partitions would fill a task's memory, hence the fixed number.
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    records = distinct_records(log.select(*RECORD_ID, "timestamp", F.to_json(F.map_from_entries(found)).alias("shape")), partitions)
    shapes = records.groupBy("shape").agg(F.count("*").alias("n"), F.min("timestamp").alias("first"), F.max("timestamp").alias("last"))
    fields = shapes.select("n", "first", "last", F.explode(F.from_json("shape", "map<string, string>")).alias("field", "type"))
    declared = F.create_map(*(F.lit(x) for pair in DECLARED_KINDS.items() for x in pair))
    counted = fields.groupBy("field", "type").agg(F.sum("n").alias("records"), F.min("first").alias("first_seen"), F.max("last").alias("last_seen"))
    kind = F.element_at(declared, F.col("field"))
    return counted.withColumn("declared", F.coalesce((kind == F.col("type")) | (kind.isNotNull() & (F.col("type") == "null")), F.lit(False)))


PAYLOAD_SCHEMA_DRIFT_SQL = """
WITH r AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" AS ts, value FROM click_log),
j AS (SELECT ts, TRY_CAST(value AS JSON) AS j FROM r),
o AS (SELECT ts, j, unnest(json_keys(j)) AS field FROM j WHERE json_type(j) = 'OBJECT'),
t AS (
  SELECT ts, field, CASE json_type(j->('$."' || field || '"')) WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean'
    WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' WHEN 'NULL' THEN 'null' ELSE 'number' END AS type FROM o
)
SELECT field, type, count(*) AS records, min(ts) AS first_seen, max(ts) AS last_seen,
  (field IN ('timestamp', 'cost') AND type IN ('number', 'null')) OR (field IN ('ip', 'user', 'action', 'domain', 'campaign') AND type IN ('string', 'null')) AS declared
FROM t GROUP BY field, type
"""


def rings(sightings: DataFrame) -> DataFrame:
    """Users of ``sightings`` (user, ip; different rows) who are linked through shared addresses, by ring.

    An address links all its users to the first of them, so it adds one link per user and not one per pair.
    """
    first = sightings.groupBy("ip").agg(F.min("user").alias("b"))
    checkpoint_root(sightings.sparkSession)
    found = components(sightings.join(first, "ip").where("user <> b").select(F.col("user").alias("a"), "b")).withColumnRenamed("node", "user")
    sizes = found.groupBy("root").agg(F.count("*").alias("ring_users"))
    addresses = sightings.join(found, "user").select("root", "ip").distinct().groupBy("root").agg(F.count("*").alias("ring_ips"))
    return found.join(sizes.join(addresses, "root"), "root").select("user", F.col("root").alias("ring"), "ring_users", "ring_ips")


def fraud_rings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users linked, directly or through others, by addresses with a blocked prefix."""
    c = ops.clicks(click_log(spark, tables_dir), fields=["user", "ip"], validity=True, dedupe=False)
    return rings(c.where(F.col("is_valid") & F.col("user").isNotNull() & is_blocked_ip(F.col("ip"))).select("user", "ip").distinct())


FRAUD_RINGS_SQL = f"""
WITH RECURSIVE {CLICKS_CTE_SQL},
flagged AS MATERIALIZED (SELECT DISTINCT "user" AS u, ip FROM clicks WHERE is_valid AND "user" IS NOT NULL AND {DUCKDB_FRAUD_FLAG}),
links AS MATERIALIZED (SELECT DISTINCT a.u, b.u AS v FROM flagged a JOIN flagged b USING (ip)),
reach AS (SELECT u, v FROM links UNION SELECT r.u, l.v FROM reach r JOIN links l ON l.u = r.v),
ring AS (SELECT u, min(v) AS ring, count(*) AS ring_users FROM reach GROUP BY u HAVING count(*) > 1)
SELECT u AS "user", ring, ring_users, (SELECT count(DISTINCT ip) FROM flagged f JOIN ring g ON g.u = f.u WHERE g.ring = ring.ring) AS ring_ips FROM ring
"""

SKETCH_SIZE = 1024  # ranks are then off by about a third of a percent
PERIODS = ["hour", "day", "week"]


def add_to_rollup(spark: SparkSession, path: str, waits: DataFrame) -> DataFrame:
    """Add ``waits`` (group_id, polled_at, wait_us) to the hourly summaries at ``path``; returns all of them.

    A summary is a sketch of a few kilobytes, however many waits it holds.  Waits are added as often as they come.
    """
    sketch = F.kll_sketch_agg_bigint("wait_us", F.lit(SKETCH_SIZE)).alias("sketch")
    hourly = waits.groupBy("group_id", utc_hour("polled_at").alias("hour")).agg(F.count("*").alias("n"), sketch)
    merged = lambda both: both.groupBy("group_id", "hour").agg(F.sum("n").alias("n"), F.kll_merge_agg_bigint("sketch").alias("sketch"))
    return tables.merge(spark, path, hourly, merged)


def percentiles_by_period(summaries: DataFrame) -> DataFrame:
    """Tail percentiles in milliseconds per group and UTC hour, day and week, from hourly summaries alone."""
    day = F.floor(F.unix_seconds("hour") / 86400)
    week = F.floor((day + 3) / 7) * 7 - 3  # day 0 was a Thursday
    starts = {"hour": F.unix_seconds("hour"), "day": day * 86400, "week": week * 86400}
    spread = F.explode(F.array(*(F.struct(F.lit(p).alias("period"), starts[p].cast("long").alias("start")) for p in PERIODS)))
    periods = summaries.select("group_id", "n", "sketch", spread.alias("p")).groupBy("group_id", "p.period", "p.start")
    whole = periods.agg(F.sum("n").alias("n"), F.kll_merge_agg_bigint("sketch").alias("sketch"))
    tails = [(F.kll_sketch_get_quantile_bigint("sketch", F.lit(float(q))) / 1000.0).alias(name) for name, q in TAIL_PERCENTILES.items()]
    return whole.select("group_id", "period", F.timestamp_seconds("start").alias("period_start"), "n", *tails)


def wait_percentile_rollup(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Add the consumers' waits to the rollup at ``target`` (a new one by default) and report every period in it."""
    records = distinct_records(click_log(spark, tables_dir).select(*RECORD_ID, "timestamp"))
    consumed = table(spark, tables_dir, "consume_times").join(records, RECORD_ID)
    waits = consumed.select("group_id", "polled_at", (F.unix_micros("polled_at") - F.unix_micros("timestamp")).alias("wait_us"))
    return percentiles_by_period(add_to_rollup(spark, target or new_work_dir(spark, "wait-rollup"), waits))
