"""Following files that grow, and the reports of a running ingest, on small made-up input."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tests.conftest import as_multiset
from tidelog.plans import feeds
from tidelog.sources.growing import GrowingReader, open_folder, read_lines


def lines_of(name, data):
    at, out = 0, []
    for line in data.split(b"\n")[:-1]:
        out.append((name, at, None, line.decode()))
        at += len(line) + 1
    return out


def test_added_lines_are_published_once_also_after_a_restart(spark, tmp_path):
    # Made-up text that is cut in the middle of lines and characters.
    files = {"a.log": "één\n\n  zwei \r\nthree\n".encode() * 3, "b/c.log": "漢字\nx\nlast, never ended".encode()}
    folder, out = tmp_path / "in", str(tmp_path / "out")
    (folder / "b").mkdir(parents=True)
    query = None
    for step in range(1, 5):
        for name, data in files.items():
            with open(folder / name, "ab") as f:
                f.write(data[len(data) * (step - 1) // 4 : len(data) * step // 4])
        if step != 2:  # the second step goes on with the query of the first
            query = feeds.follow_files(spark, str(folder), out, str(tmp_path / "checkpoint"), {"processingTime": "0 seconds"})
        query.processAllAvailable()
        if step != 1:
            query.stop()
    found = spark.read.option("recursiveFileLookup", "true").parquet(out).select("file_name", "byte_position", "key", "value")
    assert as_multiset(found.collect()) == as_multiset([r for name, data in files.items() for r in lines_of(name, data)])


def test_tasks_share_a_file_without_losing_or_repeating_lines(tmp_path):
    rng = random.Random(3)
    data = b"\n".join(b"x" * rng.choice([0, 1, 5, 30]) for _ in range(300)) + b"\nrest"
    (tmp_path / "f").write_bytes(data)
    for task_bytes in (1, 7, 64, 10_000):
        reader = GrowingReader(str(tmp_path), task_bytes)
        end = reader.latestOffset()
        assert end == {"f": len(data) - 4}
        files, root = open_folder(str(tmp_path))
        batches = [b for p in reader.partitions({}, end) for b in read_lines(files.open_input_file(f"{root}/f"), p)]
        assert [(r["byte_position"], r["value"].decode()) for b in batches for r in b.to_pylist()] == [(r[1], r[3]) for r in lines_of("f", data)]


def test_reports_arrive_while_the_ingest_runs(spark, data_root, tmp_path):
    report = feeds.TrafficReport("test_ingest")
    tables, work = f"{data_root}/sf0.001", str(tmp_path / "work")
    first = feeds.monitored_click_ingest(spark, tables, work_dir=work, report=report)
    totals = {c: sum(r[c] for r in first.collect()) for c in ("rows_read", "accepted", "rejected")}
    assert sum(r["rows_read"] for r in report.recent) == totals["rows_read"]
    assert sum(r["rejected"] for r in report.recent) >= totals["rejected"] > 0
    assert all(r["processing_ms"] > 0 and r["wait_ms"] > 0 for r in report.recent)
    again = feeds.monitored_click_ingest(spark, tables, work_dir=work)
    assert as_multiset(again.collect()) == as_multiset(first.collect())


def test_a_batch_from_one_file_is_spread_over_tasks(spark):
    # Made-up records: one partition of a topic, every third repeated, every fifth rejected.
    rows = [("clicks", 0, k, k % 5 > 0, "raw" * 10) for k in range(3000) for _ in range(1 + (k % 3 == 0))]
    batch = spark.createDataFrame(rows, "topic string, partition int, offset long, is_valid boolean, value string").coalesce(1)
    found = feeds.spread(batch).withColumn("task", F.spark_partition_id()).persist()
    try:
        assert found.count() == len(rows) and found.where("is_valid = (value is null)").count() == len(rows)
        assert found.groupBy("topic", "partition", "offset").agg(F.count_distinct("task").alias("n")).where("n > 1").count() == 0
    finally:
        found.unpersist()
    merging = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # so small rows aren't merged again
    try:
        sizes = [r["count"] for r in feeds.spread(batch).groupBy(F.spark_partition_id().alias("task")).count().collect()]
        assert max(sizes) < len(rows) / 4
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", merging)
