"""User functions: row-level Python logic applied through Arrow batches.

Python here is the user's extension point, not the engine: the built-in
column expressions in ``tidelog.functions`` do the same work on the JVM and
are what the other queries use.  These wrappers move rows to Python in
Arrow batches (never one row at a time over the socket).
"""

from __future__ import annotations

import json
import sys
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, StringType, StructField, StructType

# Ship these functions to the Python workers by value, so the workers need
# no copy of this package on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_INT_RANGES = {"timestamp": (-(2**63), 2**63 - 1), "cost": (-(2**31), 2**31 - 1)}
_STRINGS = ("ip", "user", "action", "domain", "campaign")


def blocked_ip(ip: str | None, prefixes: tuple[str, ...] = ("3.3", "4.4")) -> bool:
    """The fraud IP test as a plain Python function (the user's version of the rule)."""
    if ip is None:
        return False
    parts = ip.split(".")
    return len(parts) == 4 and f"{parts[0]}.{parts[1]}" in prefixes


def udf_filter(df: DataFrame, fn: Callable[..., bool], *cols: str) -> DataFrame:
    """Keep rows for which the user's boolean function returns true."""
    test = F.udf(lambda *args: bool(fn(*args)), BooleanType(), useArrow=True)
    return df.where(test(*[F.col(c) for c in cols]))


def click_action(value: str | None) -> str | None:
    """The action of a well-formed click payload whose fields have their types, else None."""
    if value is None:
        return None
    try:
        doc = json.loads(value)
    except ValueError:
        return None
    if not isinstance(doc, dict):
        return None
    for name, (lo, hi) in _INT_RANGES.items():
        v = doc.get(name)
        if v is not None and (isinstance(v, bool) or not isinstance(v, int) or not lo <= v <= hi):
            return None
    for name in _STRINGS:
        v = doc.get(name)
        if v is not None and not isinstance(v, str):
            return None
    action = doc.get("action")
    return action or None


def action_and_one(key: str | None, value: str | None) -> tuple[str, int]:
    """Re-key a record to its action (``unknown`` when missing or malformed) with a count of 1."""
    return (click_action(value) or "unknown", 1)


def map_key_values(
    df: DataFrame,
    fn: Callable[[str | None, str | None], tuple[object, object]],
    key_type=StringType(),
    value_type=IntegerType(),
) -> DataFrame:
    """Apply a one-to-one user function to every (key, value), batch by batch.

    The other columns pass through; the result adds ``new_key`` and
    ``new_value`` of the given types.
    """
    keep = [f for f in df.schema.fields if f.name not in ("key", "value")]
    schema = StructType(keep + [StructField("new_key", key_type), StructField("new_value", value_type)])
    names = [f.name for f in keep]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            keys = pdf["key"].astype(object).where(pdf["key"].notna(), None)
            values = pdf["value"].astype(object).where(pdf["value"].notna(), None)
            pairs = [fn(k, v) for k, v in zip(keys, values)]
            out = pdf[names].copy()
            out["new_key"] = [p[0] for p in pairs]
            out["new_value"] = [p[1] for p in pairs]
            yield out

    return df.mapInPandas(run, schema)


def fraud_udf_column(ip: Column, fn: Callable[[str | None], bool] = blocked_ip) -> Column:
    """The user's fraud test as an Arrow-batched Python UDF column."""
    return F.udf(lambda v: bool(fn(v)), BooleanType(), useArrow=True)(ip)
