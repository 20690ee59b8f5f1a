"""Waits over any period and rings of users, on small made-up rows."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pyarrow as pa
import pyarrow.parquet as pq

from tests.conftest import as_multiset
from tidelog.plans import watch


def test_rings_follow_long_chains(spark):
    chain = [(f"u{i:02}", f"ip{j}") for i in range(40) for j in (i, i + 1)]
    rows = [*chain, ("x", "one"), ("y", "two"), ("z", "two"), ("y", "three")]
    random.Random(1).shuffle(rows)
    found = watch.rings(spark.createDataFrame(rows, "user string, ip string"))
    assert as_multiset(found.collect()) == as_multiset([*((f"u{i:02}", "u00", 40, 41) for i in range(40)), ("y", "y", 2, 2), ("z", "y", 2, 2)])


def test_an_hour_at_the_limit_is_no_alert(spark):
    # 24 hours of 1 and 3 in turn: mean 2, deviation 1.
    rows = [(d, h, 1 + 2 * (h % 2)) for d in "ab" for h in range(24)] + [("a", 24, 5), ("b", 24, 6)] + [("c", h, 4) for h in range(24)] + [("c", 24, 3)]
    found = watch.unusual_hours(spark.createDataFrame(rows, "domain string, hour bigint, events bigint"))
    assert as_multiset(found.collect()) == [("b", 24, 6, 2.0, 1.0), ("c", 24, 3, 4.0, 0.0)]


def test_names_and_types_cross_the_shuffle_as_one_text(spark, tmp_path):
    # Made-up payloads: odd names, a nested object, a repeated record and values that are no objects.
    values = ['{"a \\"b\\"": 1, "cost": "7", "é\\u0001": {"x": 1}}', '{"cost": null}', "{}", "[1]", None, '{"cost": 3}']
    at = [dt.datetime(2025, 1, 1, 0, 0, k, tzinfo=dt.UTC) for k in range(6)]
    rows = [{"key": "k", "value": v, "topic": "t", "partition": 0, "offset": k, "timestamp": at[k]} for k, v in enumerate(values)]
    pq.write_table(pa.Table.from_pylist([*rows, rows[0]]), str(tmp_path / "click_log.parquet"))
    found = watch.payload_schema_drift(spark, str(tmp_path))
    expected = [('a "b"', "number", 0, False), ("cost", "string", 0, False), ("é\x01", "object", 0, False), ("cost", "null", 1, True), ("cost", "number", 5, True)]
    assert as_multiset(found.collect()) == as_multiset([(f, t, 1, at[k], at[k], d) for f, t, k, d in expected])
    assert "REPARTITION_BY_NUM" in found._jdf.queryExecution().executedPlan().toString()  # small partitions stay apart
