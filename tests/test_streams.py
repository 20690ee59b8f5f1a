"""Streaming jobs: restarts continue from the checkpoint and end at the batch result."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
from pyspark.sql import DataFrameWriter

from tests.conftest import as_multiset
from tidelog.plans import clickstream, logs, streams
from tidelog.streaming.sinks import keyed_insert_writer


def _split_topic(tables, name, folder, parts):
    t = pq.read_table(os.path.join(tables, f"{name}.parquet"))
    step = -(-t.num_rows // parts)
    os.makedirs(folder, exist_ok=True)
    paths = []
    for i in range(parts):
        p = os.path.join(folder, f"{name}-part{i}.parquet.staged")
        pq.write_table(t.slice(i * step, step), p)
        paths.append(p)
    return paths


def _release(path):
    # Renaming makes a fully written file appear to the stream at once.
    os.rename(path, path[: -len(".staged")])


def test_action_counts_continue_across_a_restart(spark, data_root, tmp_path):
    tables = os.path.join(data_root, "sf0.001")
    feed = str(tmp_path / "feed")
    staged = _split_topic(tables, "click_log", feed, 2)
    work = str(tmp_path / "job")
    _release(staged[0])
    first = streams.stream_action_counts(spark, feed, work_dir=work)
    first_total = sum(r.events for r in first.collect())
    _release(staged[1])
    final = streams.stream_action_counts(spark, feed, work_dir=work)
    expected = clickstream.action_counts(spark, tables)
    assert as_multiset(final.collect()) == as_multiset(expected.collect())
    assert first_total < sum(r.events for r in final.collect())


def test_latest_per_key_stream_deletes_tombstoned_keys(spark, data_root, tmp_path):
    tables = os.path.join(data_root, "sf0.001")
    got = streams.stream_latest_per_key(spark, tables, work_dir=str(tmp_path / "latest"))
    assert as_multiset(got.collect()) == as_multiset(logs.log_compaction(spark, tables).collect())


def test_tumbling_counts_never_exceed_the_batch_counts(spark, data_root, tmp_path):
    # With no grace, the stream may drop late records but never adds any.
    tables = os.path.join(data_root, "sf0.001")
    got = streams.stream_tumbling_counts(spark, tables, size="1 hour", work_dir=str(tmp_path / "windows")).collect()
    batch = {(r.action, r.window_start): r.events for r in clickstream.window_action_counts(spark, tables, size="1 hour").collect()}
    assert got
    for r in got:
        assert r.window_end > r.window_start
        assert 0 < r.events <= batch[(r.action, r.window_start)]


def test_resumable_copy_holds_each_record_once_after_lost_progress(spark, data_root, tmp_path):
    tables = os.path.join(data_root, "sf0.001")
    feed, out = str(tmp_path / "feed"), str(tmp_path / "out")
    staged = _split_topic(tables, "click_log", feed, 3)
    for p in staged[:2]:
        _release(p)
    streams.resumable_copy(spark, feed, out, str(tmp_path / "ck-a")).awaitTermination()
    _release(staged[2])
    # A fresh checkpoint stands for removed progress: everything replays.
    streams.resumable_copy(spark, feed, out, str(tmp_path / "ck-b")).awaitTermination()
    streams.resumable_copy(spark, feed, out, str(tmp_path / "ck-a")).awaitTermination()
    cols = ["key", "value", "topic", "partition", "offset", "timestamp"]
    got = spark.read.parquet(out).select(*cols).collect()
    expected = spark.read.parquet(os.path.join(tables, "click_log.parquet")).select(*cols).distinct().collect()
    assert as_multiset(got) == as_multiset(expected)


def test_late_marks_carry_stream_time_across_batches(spark, data_root, tmp_path):
    tables = os.path.join(data_root, "sf0.001")
    feed, work = str(tmp_path / "feed"), str(tmp_path / "late")
    staged = _split_topic(tables, "click_log", feed, 3)
    for p in staged:
        _release(p)
        got = streams.stream_late_records(spark, feed, work_dir=work)
    expected = logs.late_record_split(spark, tables, outputs=str(tmp_path / "split"))
    assert as_multiset(got.collect()) == as_multiset(expected.collect())


def test_foreach_runs_once_per_streamed_row(spark, data_root, tmp_path):
    from tidelog.streaming.jobs import start_foreach

    tables = os.path.join(data_root, "sf0.001")
    counter = spark.sparkContext.accumulator(0)

    def effect(_row):
        counter.add(1)

    rows = streams.topic_stream(spark, tables).select("offset")
    start_foreach(rows, effect, str(tmp_path / "ck")).awaitTermination()
    assert counter.value == spark.read.parquet(os.path.join(tables, "click_log.parquet")).count()


def test_resumable_copy_remembers_records_in_its_output_only(spark, tmp_path):
    # Made-up records, one without an offset; the second file repeats the first.
    columns = "key string, value string, topic string, partition int, offset bigint, timestamp timestamp"
    rows = [("k", str(i), "t", 0, i, None) for i in range(5)] + [("k", "none", "t", 0, None, None)]
    feed, out, checkpoint = (str(tmp_path / x) for x in ("feed", "out", "ck"))
    for some in (rows, [*rows, ("k", "5", "t", 0, 5, None)]):
        spark.createDataFrame(some, columns).coalesce(1).write.mode("append").parquet(feed)
        streams.resumable_copy(spark, feed, out, checkpoint).awaitTermination()
    assert sorted(r.value for r in spark.read.parquet(out).collect()) == ["0", "1", "2", "3", "4", "5", "none"]
    assert not os.path.exists(f"{checkpoint}/state")


def test_fraud_alerts_search_payloads_before_parsing_them_once(spark, tmp_path, capsys):
    # Made-up records: one copy, one address with escaped characters, and payloads without a blocked address.
    columns = "key string, value string, topic string, partition int, offset bigint, timestamp timestamp"
    values = ['{"ip":"4.4.a.b"}', '{"ip":"\\u0034\\u002e4.1."}', '{"ip":"4.44.1.1"}', '{"ip":"1.4.4.1"}', '{"ip":4.4}', '{"ip":"4.4.1.1"', "4.4.1.1", "", None]
    rows = [("k", v, "t", 0, i, None) for i, v in enumerate(values)]
    spark.createDataFrame([*rows, rows[0]], columns).write.parquet(str(tmp_path / "click_log.parquet"))
    work = str(tmp_path / "job")
    query = streams.fraud_stream_alerts(spark, str(tmp_path), work_dir=work, trigger={"availableNow": True})
    query.awaitTermination()
    query.explain()
    filters = [line for line in capsys.readouterr().out.splitlines() if "Filter" in line]
    assert any("Contains(value" in line for line in filters) and not any("from_json" in line for line in filters)
    assert sorted((r.offset, r.ip) for r in spark.read.parquet(f"{work}/out/*").collect()) == [(0, "4.4.a.b"), (1, "4.4.1.")]


def test_keyed_inserts_reuse_how_rows_were_dealt_unless_a_key_is_null(spark, tmp_path, monkeypatch):
    # Made-up records with copies, null keys and a topic whose name looks like a number.
    columns, plans = "topic string, partition int, offset bigint, value string", []
    first = [("007", 0, 1, "a"), ("007", 0, 1, "a"), ("007", None, 2, "b"), (None, 1, None, "c")]
    second = [*first, ("007", 0, 2, "d"), ("007", 0, 2, "d"), ("7", 1, None, None), (None, 1, 3, "e")]
    third = [("007", 0, 1, "a"), ("007", 0, 3, "f"), ("007", 0, 3, "f")]
    save = DataFrameWriter.parquet
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda self, *a: plans.append(self._df._jdf.queryExecution().executedPlan().toString()) or save(self, *a))
    for ranges in ({"range_col": "offset", "progress_path": str(tmp_path / "progress")}, {}):
        out = str(tmp_path / f"out-{len(ranges)}")
        insert = keyed_insert_writer(out, ["topic", "partition", "offset"], ["topic", "partition"], **ranges)
        null_safe = []
        for batch_id, rows in enumerate((first, second, second, third, [])):
            insert(spark.createDataFrame(rows, columns), batch_id)
            null_safe.append("coalesce(offset#" in plans[-1])
        assert null_safe[:4] == [False, True, True, False]
        got = spark.read.schema(columns).parquet(out).select("topic", "partition", "offset", "value").collect()
        assert as_multiset(got) == as_multiset({*second, *third})
    progress = spark.read.parquet(str(tmp_path / "progress/*")).where("batch_id = 1").select("topic", "partition", "max_offset").collect()
    assert as_multiset(progress) == as_multiset([("007", 0, 2), ("007", None, 2), ("7", 1, None), (None, 1, 3)])
