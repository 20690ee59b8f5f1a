"""Clickstream operators: parsed records and the per-domain reports.

Every function takes a topic DataFrame with the record envelope (or the
parsed clicks built from it) and returns a DataFrame; the same functions
serve batch and streaming inputs wherever Spark allows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelog.functions.clicks import CLICK_FIELDS, action_label, is_blocked_ip, with_click_fields
from tidelog.sources.topics import RECORD_ID, distinct_records


def clicks(
    log: DataFrame,
    envelope: list[str] | None = None,
    fields: list[str] | None = None,
    validity: bool = False,
    dedupe: bool = True,
    rename: dict[str, str] | None = None,
    barrier: bool | None = None,
) -> DataFrame:
    """Parsed click records, one row per record identity.

    ``envelope`` lists the envelope columns to keep besides the identity;
    ``fields`` the payload fields to parse (all seven by default).  ``rename``
    renames envelope columns, which is needed to keep the envelope
    ``timestamp`` beside the payload field of the same name.  The payload is
    parsed before the de-duplicating shuffle, so only the narrow parsed
    columns cross it.
    """
    rename = rename or {}
    fields = list(CLICK_FIELDS if fields is None else fields)
    keep = list(dict.fromkeys(RECORD_ID + (envelope or [])))
    clash = [c for c in keep if c in fields and c not in rename]
    if clash:
        raise ValueError(f"envelope columns {clash} clash with payload fields; rename them")
    src = log.select(*[F.col(c).alias(rename.get(c, c)) for c in keep], F.col("value").alias("_payload"))
    out = [rename.get(c, c) for c in keep] + fields + (["is_valid"] if validity else [])
    parsed = with_click_fields(src, value="_payload", fields=fields, validity=validity, barrier=barrier).select(*out)
    return distinct_records(parsed) if dedupe else parsed


def cost_stats(clicks_df: DataFrame) -> DataFrame:
    """Impressions and min / mean / max cost per payload domain (null domain included)."""
    return clicks_df.groupBy("domain").agg(
        F.count(F.lit(1)).alias("impressions"),
        F.min("cost").alias("min_cost"),
        F.avg("cost").alias("avg_cost"),
        F.max("cost").alias("max_cost"),
    )


def domain_action_counts(clicks_df: DataFrame) -> DataFrame:
    """``COUNT(action)`` per (domain, action): a null-action pair reports 0."""
    return clicks_df.groupBy("domain", "action").agg(F.count("action").alias("events"))


def action_counts(clicks_df: DataFrame) -> DataFrame:
    """Records per action label; invalid, null and empty actions are ``unknown``."""
    return (
        clicks_df.select(action_label(F.col("is_valid"), F.col("action")).alias("action"))
        .groupBy("action")
        .agg(F.count(F.lit(1)).alias("events"))
    )


def action_pivot(clicks_df: DataFrame) -> DataFrame:
    """One count column per action (views, clicks, blocks) for every domain."""
    a = F.col("action")
    return clicks_df.groupBy("domain").agg(
        F.count_if(a == "viewed").alias("views"),
        F.count_if(a == "clicked").alias("clicks"),
        F.count_if(a == "blocked").alias("blocks"),
    )


def click_ratio(valid_clicks: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Clicks, events and clicks / events per domain (and any extra grouping)."""
    by = by or ["domain"]
    return (
        valid_clicks.groupBy(*by)
        .agg(F.count_if(F.col("action") == "clicked").alias("clicks"), F.count(F.lit(1)).alias("events"))
        .withColumn("click_ratio", F.col("clicks").cast("double") / F.col("events"))
    )


def fraud_summary(clicks_df: DataFrame, prefixes: list[str] | None = None) -> DataFrame:
    """Total records and those whose IP has a blocked prefix, in one pass."""
    return clicks_df.agg(
        F.count(F.lit(1)).alias("total_records"),
        F.count_if(is_blocked_ip(F.col("ip"), prefixes)).alias("fraud_records"),
    )
