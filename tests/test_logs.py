"""Keyed-log behaviour on the small examples of the compaction and placement guides."""

from __future__ import annotations

import datetime as dt
import random
import zlib

from pyspark.sql import functions as F

from tests.conftest import as_multiset
from tidelog.operators.compaction import compact_below, latest_per_key
from tidelog.plans.logs import consumer_lag, late_records

ENVELOPE = "key string, value string, topic string, partition int, offset bigint, timestamp timestamp"


def _log(spark, pairs, partition=0):
    rows = [(k, v, "t", partition, i, None) for i, (k, v) in enumerate(pairs)]
    return spark.createDataFrame(rows, ENVELOPE)


# Seven made-up updates of three keys, offsets 0 to 6.
UPDATES = [("k1", "v1a"), ("k2", "v2a"), ("k1", "v1b"), ("k1", "v1c"), ("k2", "v2b"), ("k3", "v3a"), ("k2", "v2c")]


def test_compaction_keeps_latest_value_per_key(spark):
    out = latest_per_key(_log(spark, UPDATES), ["topic", "partition", "key"])
    assert sorted((r.key, r.value) for r in out.collect()) == [("k1", "v1c"), ("k2", "v2c"), ("k3", "v3a")]


def test_compaction_is_idempotent_and_drops_tombstones(spark):
    log = _log(spark, UPDATES + [("k3", None), ("k4", ""), ("k4", "")])
    once = latest_per_key(log, ["topic", "partition", "key"])
    twice = latest_per_key(once, ["topic", "partition", "key"])
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    assert sorted(r.key for r in once.collect()) == ["k1", "k2", "k4"]


def test_partial_compaction_keeps_the_tail_whole(spark):
    cut = spark.createDataFrame([("t", 0, 6)], "topic string, partition int, cutoff bigint")
    out = compact_below(_log(spark, UPDATES), cut, ["topic", "partition", "key"])
    assert sorted((r.offset, r.key, r.value) for r in out.collect()) == [
        (3, "k1", "v1c"),
        (4, "k2", "v2b"),
        (5, "k3", "v3a"),
        (6, "k2", "v2c"),
    ]


def test_key_placement_matches_the_guide_sample(spark):
    # Sample keys and the partitions they land in out of ten.
    expected = {"A": 5, "B": 3, "C": 3, "D": 2, "E": 8, "F": 2, "G": 8}
    df = spark.createDataFrame([(k,) for k in expected], "key string")
    got = {r.key: r.p for r in df.select("key", F.pmod(F.crc32(F.col("key").cast("binary")), F.lit(10)).alias("p")).collect()}
    assert got == expected
    assert all(zlib.crc32(k.encode()) % 10 == p for k, p in expected.items())


def test_consumer_lag_reports_zero_lag_and_uncommitted_partitions(spark):
    # Made-up log ends and commits: one stale commit, one partition never
    # committed and one commit for a partition the log does not have.
    log = spark.createDataFrame([("t", 0, 8), ("t", 1, 30), ("t", 2, 4)], "topic string, partition int, offset bigint")
    commits = spark.createDataFrame(
        [("g", "t", 0, 9, 1), ("g", "t", 1, 31, 1), ("g", "t", 1, 20, 0), ("g", "t", 10, 5, 0)],
        "group_id string, topic string, partition int, committed_offset bigint, committed_at int",
    ).withColumn("committed_at", F.timestamp_seconds("committed_at"))
    got = sorted(tuple(r) for r in consumer_lag(log, commits).collect())
    assert got == [("g", "t", 0, 9, 9, 0), ("g", "t", 1, 31, 31, 0), ("g", "t", 2, None, 5, None), ("g", "t", 10, 5, None, None)]


def test_late_marks_go_on_from_earlier_stream_times(spark):
    # Made-up records of two partitions, one without a topic name, whose times go back now and then.
    rng = random.Random(3)
    rows = [(t, 0, k, dt.datetime(2025, 1, 1, tzinfo=dt.UTC) + dt.timedelta(seconds=k + rng.randrange(-30, 30))) for t in ("t", None) for k in range(200)]
    make = lambda some: spark.createDataFrame(some, "topic string, partition int, offset bigint, timestamp timestamp")
    first, second = make([r for r in rows if r[2] < 90]), make([r for r in rows if r[2] >= 90])
    earlier = first.groupBy("topic", "partition").agg(F.max("timestamp").alias("stream_time"))
    parts = late_records(first).collect() + late_records(second, earlier=earlier).collect()
    whole = late_records(make(rows)).collect()
    assert as_multiset(parts) == as_multiset(whole) and {r.late for r in whole} == {True, False}
