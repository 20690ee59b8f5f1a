"""As-of joins: for each event, the best of the records known at its time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidelog.operators.ordering import max_before


def with_best_before(events: DataFrame, records: DataFrame, keys: list[str], event_time: str, record_time: str, best: Column, out: str = "found") -> DataFrame:
    """``events`` with the greatest ``best`` (a struct) of ``records`` with equal ``keys`` and a time at or before the event's.

    Events and records are laid out in one order of keys and time, cut into even ranges, and a running maximum does the
    rest.  So no event is ever paired with all records of its key, and a key that holds much of the data
    spreads over many tasks.  Events without such a record get null; null keys are equal.
    """
    known = records.select(*keys, F.col(record_time).alias("_time"), F.lit(0).alias("_kind"), best.alias("_best"))
    asked = events.select(*keys, F.col(event_time).alias("_time"), F.lit(1).alias("_kind"), F.struct(*events.columns).alias("_event"))
    both = known.unionByName(asked, allowMissingColumns=True)
    order = [*keys, "_time", "_kind"]  # records of the same time come first
    return max_before(both, keys, [F.col(c) for c in order], "_best", out).where("_kind = 1").select("_event.*", out)
