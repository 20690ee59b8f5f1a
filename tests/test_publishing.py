"""Serialisation round trips, placement, sampling and codecs over the smallest tables."""

from __future__ import annotations

import csv
import io
import math
import os
import zlib

import pyarrow.parquet as pq

from tidelog.functions.clicks import with_click_fields
from tidelog.plans import topics
from tidelog.plans.clickstream import parse_clicks, sample_rows
from tidelog.plans.topics import (
    clickstream_csv_publish,
    clickstream_json_publish,
    compare_multisets,
    compressed_log_write,
    repartition_by_key,
    row_sums,
)

FIELDS = ["timestamp", "ip", "user", "action", "domain", "campaign", "cost"]


def _tables(root):
    return os.path.join(root, "sf0.001")


def _valid_parsed(spark, tables):
    parsed = with_click_fields(spark.read.parquet(os.path.join(tables, "click_log.parquet")), validity=True)
    rows = parsed.where("is_valid").select("partition", "offset", *FIELDS).distinct().collect()
    return {(r.partition, r.offset): tuple(r[f] for f in FIELDS) for r in rows}


def test_json_values_parse_back_to_the_same_fields(spark, data_root):
    tables = _tables(data_root)
    out = clickstream_json_publish(spark, tables)
    back = with_click_fields(out, validity=True).collect()
    expected = _valid_parsed(spark, tables)
    assert {(r.source_partition, r.source_offset) for r in back} == set(expected)
    for r in back:
        assert r.is_valid
        assert tuple(r[f] for f in FIELDS) == expected[(r.source_partition, r.source_offset)]
        assert r.key == r.domain


def test_csv_lines_have_seven_fields_in_order_and_sequence_keys(spark, data_root):
    tables = _tables(data_root)
    rows = clickstream_csv_publish(spark, tables).collect()
    expected = _valid_parsed(spark, tables)
    assert sorted(int(r.key) for r in rows) == list(range(len(expected)))
    for r in rows:
        fields = next(csv.reader(io.StringIO(r.value)))
        assert len(fields) == 7
        want = expected[(r.source_partition, r.source_offset)]
        assert fields == ["" if v is None else str(v) for v in want]


def test_repartition_by_key_against_crc32(spark, data_root):
    tables = _tables(data_root)
    t = pq.read_table(os.path.join(tables, "click_log.parquet")).to_pandas().drop_duplicates(["topic", "partition", "offset"])
    t = t.sort_values(["timestamp", "partition", "offset"])
    expected, seen = {}, {}
    for k, p, o in zip(t["key"], t["partition"], t["offset"]):
        placed = zlib.crc32((k if k is not None else str(o)).encode("utf-8")) % 10
        expected[(p, o)] = (placed, seen.get(placed, 0))
        seen[placed] = seen.get(placed, 0) + 1
    got = {(r.source_partition, r.source_offset): (r.new_partition, r.new_offset) for r in repartition_by_key(spark, tables).collect()}
    assert got == expected


def test_sample_is_reproducible_and_near_ten_percent(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    a = sample_rows(spark, tables, 0.1, 11).select("topic", "partition", "offset").collect()
    b = sample_rows(spark, tables, 0.1, 11).select("topic", "partition", "offset").collect()
    assert sorted(a) == sorted(b) and len(set(a)) == len(a)
    n = parse_clicks(spark, tables).count()
    assert abs(len(a) - 0.1 * n) <= 4 * math.sqrt(n * 0.1 * 0.9)


def test_every_codec_reads_back_the_same_rows(spark, data_root, tmp_path):
    tables = _tables(data_root)
    out = {r.codec: r for r in compressed_log_write(spark, tables, work_dir=str(tmp_path)).collect()}
    n = pq.read_metadata(os.path.join(tables, "click_log.parquet")).num_rows
    assert set(out) == {"none", "gzip", "snappy", "lz4", "zstd"}
    assert all(r.records == n and r.same_rows and r.bytes > 0 for r in out.values())


def test_codecs_are_checked_by_one_pass_over_the_log_and_one_over_each_copy(spark, tmp_path, monkeypatch):
    # Made-up rows: a repeated one, and nulls.
    rows, passes, sums = [("x", None), ("x", None), (None, None)], [], topics.row_sums
    monkeypatch.setattr(topics, "row_sums", lambda *of: passes.append(of) or sums(*of))
    for name, some in (("full", rows), ("empty", [])):
        spark.createDataFrame(some, "key string, value string").repartition(2).write.parquet(str(tmp_path / name / "click_log.parquet"))
        out = compressed_log_write(spark, str(tmp_path / name), ["none", "gzip"], str(tmp_path / name / "out")).collect()
        sizes = {c: sum(f.stat().st_size for f in (tmp_path / name / "out" / c).glob("part-*")) if some else 0 for c in ("none", "gzip")}
        assert [tuple(r) for r in out] == [(c, len(some), True, sizes[c]) for c in ("none", "gzip")]
    assert len(passes) == 2 * (1 + 2)


def test_multiset_comparison_counts_repeats_and_nulls(spark):
    # Made-up rows: a repeated row, a null field, and one changed value.
    a = spark.createDataFrame([(1, "x"), (1, "x"), (2, None)], "k int, v string")
    same = spark.createDataFrame([(2, None), (1, "x"), (1, "x")], "k int, v string")
    fewer = spark.createDataFrame([(1, "x"), (2, None)], "k int, v string")
    changed = spark.createDataFrame([(1, "x"), (1, "x"), (2, "")], "k int, v string")
    assert compare_multisets(a, same) == (3, 0)
    assert compare_multisets(a, fewer) == (2, 1)
    assert compare_multisets(a, changed) == (3, 2)


def test_equal_rows_are_compared_without_a_shuffle_of_rows(spark):
    # Made-up rows: values that change places with a null, and counts that differ while the number of rows doesn't.
    rows = spark.createDataFrame([("x", None), ("x", None), (None, "y")], "k string, v string")
    assert row_sums(rows) == row_sums(rows.select("v", "k").repartition(3))
    for other in ([("x", None), (None, "x"), (None, "y")], [("x", None), (None, "y"), (None, "y")]):
        assert row_sums(rows) != row_sums(spark.createDataFrame(other, "k string, v string"))
