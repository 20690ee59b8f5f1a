"""Results don't depend on how tables are stored, partitioned or read: several files, half-written versions, time zones."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import as_multiset
from tidelog.operators.compaction import latest_per_key
from tidelog.plans import clickstream, fraud, logs, streams, topics
from tidelog.sources.tables import merge, read_current
from tidelog.sources.topics import ENVELOPE_SCHEMA


@pytest.fixture(scope="module")
def folders(spark, data_root, tmp_path_factory):
    """The topic tables as folders of several files each."""
    out = str(tmp_path_factory.mktemp("folders"))
    for name in ("click_log", "update_log"):
        spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet").repartition(3).write.parquet(f"{out}/{name}.parquet")
    return out


@pytest.mark.parametrize(
    "stream, batch",
    [
        (streams.stream_action_counts, clickstream.action_counts),
        (streams.clickstream_stream_report, clickstream.domain_cost_stats),
        (streams.stream_latest_per_key, logs.log_compaction),
    ],
)
def test_streams_read_tables_of_several_files(spark, folders, data_root, stream, batch):
    whole = batch(spark, f"{data_root}/sf0.001")
    assert as_multiset(stream(spark, folders).select(*whole.columns).collect()) == as_multiset(whole.collect())


def test_sample_is_the_same_for_any_partitioning(spark, folders, data_root):
    one = topics_ids(clickstream.sample_rows(spark, f"{data_root}/sf0.001"))
    assert one and one == topics_ids(clickstream.sample_rows(spark, folders))


def topics_ids(df):
    return {tuple(r) for r in df.select("topic", "partition", "offset").collect()}


@pytest.mark.parametrize("zone", ["America/New_York", "Asia/Kolkata"])
def test_utc_hours_and_instants_in_any_session_zone(spark, data_root, zone):
    tables = f"{data_root}/sf0.001"
    queries = [fraud.hourly_fraud_counts, clickstream.hourly_click_ratio, fraud.fraud_users, topics.start_position_read, logs.partial_compaction]
    # Instants as numbers: Python would show them in its own zone.
    read = lambda q: as_multiset((df := q(spark, tables)).select(*(F.unix_micros(c) if t == "timestamp" else c for c, t in df.dtypes)).collect())
    expected = [read(q) for q in queries]
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        assert [read(q) for q in queries] == expected
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_half_written_merge_is_ignored(spark, tmp_path):
    path, keep_all = str(tmp_path / "table"), lambda df: df
    merge(spark, path, spark.range(60), keep_all)
    merge(spark, path, spark.range(60, 65), keep_all)
    os.remove(f"{path}/merge-000000001/_SUCCESS")
    assert read_current(spark, path).count() == 60
    assert merge(spark, path, spark.range(60, 63), keep_all).count() == 63


def test_merge_replaces_adds_and_deletes_rows(spark, tmp_path):
    path = str(tmp_path / "table")
    upsert = lambda df: latest_per_key(df, ["id"], order="rev", tombstone=None).where("rev <> 9")
    rows = lambda ids, rev: spark.range(*ids).select("id", F.lit(rev).alias("rev"))
    merge(spark, path, rows((0, 20), 1), upsert)
    merge(spark, path, rows((7, 8), 2), upsert)
    # A column the table doesn't have yet.
    merge(spark, path, rows((30, 31), 5).withColumn("note", F.lit("new")), upsert)
    found = merge(spark, path, rows((0, 5), 9), upsert)
    assert as_multiset(found.where("id in (4, 7, 8, 30)").collect()) == [(7, 2, None), (8, 1, None), (30, 5, "new")]
    assert found.count() == 16


def test_tumbling_counts_keep_open_windows_and_drop_closed_ones(spark, tmp_path):
    feed, work = str(tmp_path / "feed"), str(tmp_path / "work")
    start = dt.datetime(2025, 6, 2, tzinfo=dt.UTC)

    def arrive(batch, seconds):
        rows = [("k", '{"action":"clicked"}', "t", 0, 100 * batch + i, start + dt.timedelta(seconds=s)) for i, s in enumerate(seconds)]
        spark.createDataFrame(rows, ENVELOPE_SCHEMA).coalesce(1).write.parquet(f"{feed}/click_log-{batch}.parquet")
        return streams.stream_tumbling_counts(spark, feed, work_dir=work)

    arrive(0, [1, 5])
    arrive(1, [3, 4, 6])  # earlier than second 5, but their window is open
    arrive(2, [12])
    found = arrive(3, [7, 13])  # the window of second 7 has closed
    assert sorted(r.events for r in found.collect()) == [2, 5]


def test_blocklist_prefix_added_while_the_stream_runs(spark, tmp_path):
    feed, work = str(tmp_path / "feed"), str(tmp_path / "work")
    columns = "prefix string, added_at timestamp, source string"

    def arrive(batch, prefix):
        spark.createDataFrame([(prefix, None, None)], columns).coalesce(1).write.mode("append").parquet(f"{feed}/ip_blocklist.parquet")
        row = [("k", '{"ip":"9.9.1.1"}', "t", 0, batch, dt.datetime(2025, 6, 2, tzinfo=dt.UTC))]
        spark.createDataFrame(row, ENVELOPE_SCHEMA).write.parquet(f"{feed}/click_log-{batch}.parquet")

    arrive(0, "1.1")
    query = streams.stream_blocklist_alerts(spark, feed, work_dir=work, trigger={"processingTime": "1 second"})
    try:
        query.processAllAvailable()
        arrive(1, "9.9")
        query.processAllAvailable()
    finally:
        query.stop()
    assert [r.offset for r in spark.read.option("recursiveFileLookup", "true").parquet(f"{work}/out").collect()] == [1]
