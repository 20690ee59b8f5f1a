"""Property test: the column parsing rule agrees with a plain Python model of it.

Payloads are generated objects whose seven fields take values of every JSON
type, including integers beyond the declared ranges, next to extra fields.
"""

from __future__ import annotations

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tidelog.functions.clicks import CLICK_FIELDS, with_click_fields

INT_RANGES = {"timestamp": (-(2**63), 2**63 - 1), "cost": (-(2**31), 2**31 - 1)}

scalar = st.one_of(
    st.none(),
    st.booleans(),
    st.integers(min_value=-(2**70), max_value=2**70),
    st.integers(min_value=-100, max_value=100),
    st.floats(allow_nan=False, allow_infinity=False),
    st.text(max_size=6),
    st.sampled_from(["clicked", "4.4.1.1", "123", "true", "{x}", ""]),
)
value = st.one_of(scalar, st.lists(scalar, max_size=2), st.dictionaries(st.sampled_from(["ip", "a"]), scalar, max_size=2))
payload = st.dictionaries(st.sampled_from(CLICK_FIELDS + ["extra", "session"]), value, max_size=9)


def model(doc: dict) -> tuple:
    """Expected (valid, fields) for a well-formed object."""
    fields, valid = [], True
    for name in CLICK_FIELDS:
        v = doc.get(name)
        if name in INT_RANGES:
            lo, hi = INT_RANGES[name]
            ok = isinstance(v, int) and not isinstance(v, bool) and lo <= v <= hi
        else:
            ok = isinstance(v, str)
        if v is not None and not ok:
            valid = False
        fields.append(v if ok else None)
    return valid, tuple(fields)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.too_slow, HealthCheck.function_scoped_fixture])
@given(st.lists(payload, min_size=40, max_size=40))
def test_parsing_matches_the_model(spark, docs):
    rows = [(i, json.dumps(d)) for i, d in enumerate(docs)]
    df = spark.createDataFrame(rows, "i int, value string")
    got = {r.i: (r.is_valid, tuple(r[f] for f in CLICK_FIELDS)) for r in with_click_fields(df, validity=True).collect()}
    for i, d in enumerate(docs):
        assert got[i] == model(d), rows[i][1]
