"""Relations that must hold between the reports on the same tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tidelog.functions.clicks import with_click_fields
from tidelog.operators.clicks import action_counts, click_ratio
from tidelog.operators.ordering import running_count
from tidelog.plans import clickstream, fraud, logs
from tidelog.plans.topics import running_counts


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "odd")


def test_action_counts_sum_to_the_record_count(spark, tables):
    total = clickstream.record_count(spark, tables).first().records
    assert sum(r.events for r in clickstream.action_counts(spark, tables).collect()) == total
    assert sum(r.impressions for r in clickstream.domain_cost_stats(spark, tables).collect()) == total


def test_action_pivot_never_exceeds_impressions(spark, tables):
    impressions = {r.domain: r.impressions for r in clickstream.domain_cost_stats(spark, tables).collect()}
    for r in clickstream.action_pivot(spark, tables).collect():
        assert r.views + r.clicks + r.blocks <= impressions[r.domain]


def test_blocklist_sides_split_the_records(spark, tables):
    keep = {(r.partition, r.offset) for r in fraud.blocklist_keep(spark, tables).collect()}
    drop = {(r.partition, r.offset) for r in fraud.blocklist_drop(spark, tables).collect()}
    assert not keep & drop
    assert len(keep) + len(drop) == clickstream.record_count(spark, tables).first().records


def test_deltas_sum_to_the_gauge(spark, tables):
    sums = {}
    for r in logs.changelog_deltas(spark, tables).collect():
        sums[r.key] = sums.get(r.key, 0) + r.delta
    gauges = {r.metric: r.value for r in logs.changelog_gauge(spark, tables).collect()}
    assert {"traffic." + k.replace(".", "_"): v for k, v in sums.items()} == gauges


def test_running_counts_end_at_the_key_totals(spark, tables):
    last = {}
    for r in running_counts(spark, tables).collect():
        last[r.key] = max(last.get(r.key, 0), r.running_count)
    totals = {}
    for r in spark.read.parquet(os.path.join(tables, "click_log.parquet")).select("topic", "partition", "offset", "key").distinct().collect():
        totals[r.key] = totals.get(r.key, 0) + 1
    assert last == totals


def test_small_golden_examples(spark):
    # Made-up events: ten of one domain, three of them clicks.
    rows = [("facebook.com", "clicked" if i < 3 else "viewed") for i in range(10)]
    df = spark.createDataFrame(rows, "domain string, action string")
    assert click_ratio(df).first().click_ratio == pytest.approx(0.3)
    # Made-up running counts: facebook.com, foxnews.com, facebook.com -> 1, 1, 2.
    seq = spark.createDataFrame([(0, "facebook.com"), (1, "foxnews.com"), (2, "facebook.com")], "i int, key string")
    got = [r.running_count for r in running_count(seq, ["key"], [F.col("i")]).orderBy("i").collect()]
    assert got == [1, 1, 2]
    # Made-up payloads: one clicked and one viewed event map to one each.
    events = spark.createDataFrame([('{"action":"clicked"}',), ('{"action":"viewed"}',)], "value string")
    counts = {r.action: r.events for r in action_counts(with_click_fields(events, fields=["action"], validity=True)).collect()}
    assert counts == {"clicked": 1, "viewed": 1}
