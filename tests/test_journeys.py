"""Sessions, attribution, histories and billing on small made-up logs, where order and time disagree."""

from __future__ import annotations

import datetime as dt
import json
import random

from pyspark.sql import functions as F

from tests.conftest import as_multiset
from tidelog.operators.asof import with_best_before
from tidelog.plans import billing, captured
from tidelog.plans.journeys import SESSION_GAP_MS, sessions
from tidelog.sources.topics import ENVELOPE_SCHEMA

START = dt.datetime(2025, 6, 2)


def test_a_session_ends_at_exactly_half_an_hour(spark):
    # Made-up times around the gap, some before 1970.
    rng = random.Random(3)
    times = {"a": [0, SESSION_GAP_MS - 1, 2 * SESSION_GAP_MS - 1, 2 * SESSION_GAP_MS], "b": [-5, -5, 1], "c": sorted(rng.randrange(-(10**8), 10**8) for _ in range(200))}
    rows = [(u, t, "clicked" if t % 2 else "viewed") for u, some in times.items() for t in some]
    want = []
    for user, some in times.items():
        cuts = [0, *(i for i in range(1, len(some)) if some[i] - some[i - 1] >= SESSION_GAP_MS), len(some)]
        want += [(user, some[a], some[b - 1], b - a, sum(t % 2 for t in some[a:b])) for a, b in zip(cuts, cuts[1:])]
    rng.shuffle(rows)
    got = sessions(spark.createDataFrame(rows, "user string, timestamp bigint, action string"))
    assert as_multiset(got.select("user", F.unix_millis("session_start"), F.unix_millis("session_end"), "events", "clicks").collect()) == as_multiset(want)


def test_best_record_before_equals_a_search_of_all_pairs(spark):
    rng = random.Random(4)
    events = [(rng.choice("aab"), rng.randrange(30), i) for i in range(120)]
    records = [(rng.choice("aac"), rng.randrange(30), rng.randrange(1000)) for _ in range(80)]
    found = with_best_before(
        spark.createDataFrame(events, "k string, t int, id int"), spark.createDataFrame(records, "k string, at int, rank int"), ["k"], "t", "at", F.struct("rank", "at")
    )
    best = lambda k, t: max(((r, a) for key, a, r in records if key == k and a <= t), default=None)
    assert {(r.k, r.t, r.id): r.found and tuple(r.found) for r in found.collect()} == {e: best(*e[:2]) for e in events}


def change(position, op, row, image):
    return ("s", "db", "orders", position, op, row, None, image, START + dt.timedelta(seconds=100 - position))


CHANGES = "server string, db_name string, table_name string, position bigint, op string, row_id bigint, before string, after string, captured_at timestamp"


def test_history_grows_and_a_rerun_changes_nothing(spark, tmp_path):
    # Made-up changes whose capture times fall while positions rise.
    log = [change(1, "c", 1, "a"), change(2, "u", 2, "b"), change(3, "d", 1, None), change(4, None, 1, None), change(5, "c", 1, "c"), change(6, "u", 1, "c"), change(7, "d", 9, None), change(8, "d", 2, None)]
    history = None
    for n, part in enumerate([log[:3], log[:3], log[2:6], log[4:], log]):
        folder = str(tmp_path / f"changes-{n}")
        spark.createDataFrame([*part, part[0]], CHANGES).write.parquet(f"{folder}/change_events.parquet")
        history = captured.captured_row_history(spark, folder, str(tmp_path / "history"))
    whole = captured.captured_row_history(spark, folder)
    at = lambda p: START + dt.timedelta(seconds=100 - p)
    want = [(1, "a", at(1), at(3)), (2, "b", at(2), at(8)), (5, "c", at(5), at(6)), (6, "c", at(6), None)]
    columns = ["position", "row_json", "valid_from", "valid_to"]
    assert as_multiset(history.select(*columns).collect()) == as_multiset(whole.select(*columns).collect()) == as_multiset(want)


def test_retries_count_once_across_batches_and_a_restart(spark, tmp_path):
    feed, work = str(tmp_path / "feed"), str(tmp_path / "work")
    event = lambda user, cost, action="viewed": json.dumps({"timestamp": 1748822400000, "user": user, "action": action, "campaign": "c", "cost": cost})
    # Made-up records: the second batch repeats events of the first at later offsets, and brings a late one.
    batches = [[("k", event("u", 2)), ("k", event("v", 3, "clicked")), ("k", "{broken"), (None, event("u", 2))], [("k", event("u", 2)), (None, event("u", 2)), ("k", event("w", None)), ("k", event(None, 1))]]
    for n, batch in enumerate(batches):
        rows = [(k, v, "t", 0, 10 * n + i, START) for i, (k, v) in enumerate(batch)]
        spark.createDataFrame([*rows, rows[0]], ENVELOPE_SCHEMA).coalesce(1).write.parquet(f"{feed}/click_log-{n}.parquet")
        totals = billing.campaign_daily_spend(spark, feed, work_dir=work)
    assert [tuple(r) for r in totals.collect()] == [("c", dt.date(2025, 6, 2), 5, 4, 1, 3, 8)]
    quarantine = spark.read.option("recursiveFileLookup", "true").parquet(f"{work}/quarantine")
    assert [(r.key, r.value) for r in quarantine.collect()] == [("k", "{broken")]
