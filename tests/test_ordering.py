"""Range-split ordering operators against plain single-machine computations.

The inputs are small and made up, with a hot key holding most rows, null
keys and ties; the operators are forced to cut the order into many ranges
so that values must be carried across range boundaries.
"""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tidelog.operators import ordering
from tidelog.operators.ordering import exact_percentiles, max_before, ranked_percentiles, previous_value, running_count, sequence_numbers, top_n_per_key


@pytest.fixture(scope="module")
def rows():
    rnd = random.Random(7)
    out = []
    for i in range(600):
        key = "hot" if rnd.random() < 0.6 else rnd.choice(["a", "b", None, "c"])
        out.append((i, rnd.randint(0, 50), key, rnd.randint(-5, 100)))
    return out


@pytest.fixture(scope="module")
def df(spark, rows):
    return spark.createDataFrame(rows, "id int, t int, k string, v int")


@pytest.fixture(autouse=True)
def many_ranges(monkeypatch):
    monkeypatch.setattr(ordering, "_range_count", lambda df: 13)


def _order():
    return [F.col("t").asc(), F.col("id").asc()]


def _sorted(rows):
    return sorted(rows, key=lambda r: (r[1], r[0]))


def test_sequence_numbers(df, rows):
    got = {r.id: r.seq for r in sequence_numbers(df, _order()).collect()}
    assert got == {r[0]: i + 1 for i, r in enumerate(_sorted(rows))}


def test_running_count_with_hot_and_null_keys(df, rows):
    got = {r.id: r.running_count for r in running_count(df, ["k"], _order()).collect()}
    seen = defaultdict(int)
    expected = {}
    for r in _sorted(rows):
        seen[r[2]] += 1
        expected[r[0]] = seen[r[2]]
    assert got == expected


def test_previous_value(df, rows):
    got = {r.id: r.prev for r in previous_value(df, ["k"], _order(), "v", "prev").collect()}
    last = {}
    expected = {}
    for r in _sorted(rows):
        expected[r[0]] = last.get(r[2])
        last[r[2]] = r[3]
    assert got == expected


def test_max_before(df, rows):
    got = {r.id: r.m for r in max_before(df, ["k"], _order(), "v", "m").collect()}
    best = {}
    expected = {}
    for r in _sorted(rows):
        expected[r[0]] = best.get(r[2])
        best[r[2]] = r[3] if r[2] not in best else max(best[r[2]], r[3])
    assert got == expected


@pytest.mark.parametrize("method", [exact_percentiles, ranked_percentiles])
def test_exact_percentiles(df, rows, method):
    fractions = {"p50": "0.5", "p95": "0.95", "p999": "0.999", "p0": "0.001"}
    got = {r.k: (r.p50, r.p95, r.p999, r.p0) for r in method(df, ["k"], "v", fractions).collect()}
    groups = defaultdict(list)
    for r in rows:
        groups[r[2]].append(r[3])
    for k, vals in groups.items():
        vals.sort()
        n = len(vals)

        def pick(q):
            # smallest v with at least q * n values at or below it
            return next(v for v in vals if sum(1 for x in vals if x <= v) >= q * n - 1e-9)

        assert got[k] == tuple(pick(float(q)) for q in fractions.values())


def test_top_n_per_key(df, rows):
    got = sorted((r.k or "", r.id) for r in top_n_per_key(df, ["k"], [F.col("v").desc(), F.col("id").asc()], 3).collect())
    by_key = defaultdict(list)
    for r in rows:
        by_key[r[2]].append(r)
    expected = sorted((k or "", r[0]) for k, rs in by_key.items() for r in sorted(rs, key=lambda r: (-r[3], r[0]))[:3])
    assert got == expected


@pytest.mark.parametrize("method", [exact_percentiles, ranked_percentiles])
def test_exact_percentiles_with_a_value_repeated_most_of_the_time(spark, method):
    # Made-up latencies: 0 ms for two thirds of the rows.
    rows = [("g", 0.0)] * 400 + [("g", float(i)) for i in range(1, 201)]
    df = spark.createDataFrame(rows, "k string, v double")
    got = method(df, ["k"], "v", {"p50": "0.5", "p75": "0.75", "p99": "0.99"}).first()
    values = sorted(v for _, v in rows)
    n = len(values)
    assert (got.p50, got.p75, got.p99) == (values[int(0.5 * n) - 1], values[int(0.75 * n) - 1], values[int(0.99 * n) - 1])
