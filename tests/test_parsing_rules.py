"""The payload parsing rule and the fraud rule on small made-up records."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tidelog.functions.binary import bytes_to_long, long_to_bytes
from tidelog.functions.clicks import action_label, ip_prefix, is_blocked_ip, with_click_fields
from tidelog.functions.text import csv_line, format_record
from tidelog.operators.udfs import action_and_one, blocked_ip, click_action
from tidelog.sources.files import split_key_value

# Made-up payloads covering each validity case.
PAYLOADS = [
    ('{"cost":91,"action":"clicked","session":"s"}', True, "clicked"),
    ("{}", True, "unknown"),
    ('{"action":"clicked"', False, "unknown"),
    ('{"cost":"abc","action":"clicked"}', False, "unknown"),
    ('{"cost":"91","action":"clicked"}', False, "unknown"),
    ('{action:"clicked"}', False, "unknown"),
    ("{'action':'clicked'}", False, "unknown"),
    ("null", False, "unknown"),
    ('[{"action":"clicked"}]', False, "unknown"),
    ("", False, "unknown"),
    (None, False, "unknown"),
    ('{"action":""}', True, "unknown"),
    ('{"action":null,"cost":null}', True, "unknown"),
    ('{"action":"CLICKED"}', True, "CLICKED"),
    ('{"ip":123,"action":"clicked"}', False, "unknown"),
    ('{"domain":{"a":1},"action":"viewed"}', False, "unknown"),
    ('{"domain":"123","action":"viewed"}', True, "viewed"),
    ('{"cost":2147483648,"action":"viewed"}', False, "unknown"),
    ('{"cost":1.5,"action":"viewed"}', False, "unknown"),
    ('<html>{"action":"clicked"}</html>', False, "unknown"),
    ('{"ip":NaN,"action":"clicked"}', False, "unknown"),
    ('{"cost":-7,"action":"viewed","extra":{"ip":1}}', True, "viewed"),
    ('{"action":"clicked"} and more', False, "unknown"),
    ('{"action":"clicked"}{"action":"viewed"}', False, "unknown"),
    ('{"action":"clicked"},{"action":"viewed"}', False, "unknown"),
    ('{"action":"clicked"}]', False, "unknown"),
    (' {"action":"clicked"} ', True, "clicked"),
    # Made-up values that would close an array or an object put around them.
    ('{"action":"clicked"}],"x":[1', False, "unknown"),
    ('{"action":"clicked"}],"x":[{}', False, "unknown"),
    ('{"action":"clicked"},"x":{}', False, "unknown"),
    ('{"action":"clicked"},"_end":1,"v":{"a":1}', False, "unknown"),
    ('{"action":"a}b","more":{"x":{}}}', True, "a}b"),
]


def test_validity_and_action_labels(spark):
    df = spark.createDataFrame([(i, p) for i, (p, _, _) in enumerate(PAYLOADS)], "i int, value string")
    out = with_click_fields(df, validity=True).select("i", "is_valid", action_label(F.col("is_valid"), F.col("action")).alias("a"))
    got = {r.i: (r.is_valid, r.a) for r in out.collect()}
    for i, (_, valid, label) in enumerate(PAYLOADS):
        assert got[i] == (valid, label), PAYLOADS[i][0]


def test_python_user_function_agrees_with_column_rule(spark):
    for payload, valid, label in PAYLOADS:
        if payload in ("",):
            continue
        assert action_and_one(None, payload) == (label, 1), payload
        assert (click_action(payload) is not None) == (valid and label != "unknown"), payload


def test_wrongly_typed_fields_are_null_and_partial_objects_keep_the_rest(spark):
    # Made-up payloads with a numeric ip and a quoted or text cost.
    df = spark.createDataFrame(
        [('{"ip":123,"domain":"a.example","cost":"5"}',), ('{"ip":"4.4.1.1","cost":"x","domain":"b.example"}',)], "value string"
    )
    rows = with_click_fields(df).select("ip", "domain", "cost").collect()
    assert [tuple(r) for r in rows] == [(None, "a.example", None), ("4.4.1.1", "b.example", None)]


def test_text_after_an_object_gives_null_fields(spark):
    texts = [p for p, valid, _ in PAYLOADS if p and not valid and p.startswith('{"action":"clicked"}')]
    assert len(texts) >= 8
    assert {r.action for r in with_click_fields(spark.createDataFrame([(t,) for t in texts], "value string")).collect()} == {None}


# IP, flagged with prefixes 3.3 and 4.4.
IPS = [
    ("4.4.8.2", True),
    ("4.4.a.b", True),
    ("4.44.1.1", False),
    ("4.4.1", False),
    ("ip_67", False),
    (None, False),
    ("4.4.1.", True),
    ("4.4.1.2.", False),
    ("3.3.0.0", True),
    ("1.1.1.1", False),
]


def test_fraud_rule(spark):
    df = spark.createDataFrame([(ip,) for ip, _ in IPS], "ip string")
    got = [r.f for r in df.select(is_blocked_ip(F.col("ip")).alias("f")).collect()]
    assert got == [f for _, f in IPS]
    assert [blocked_ip(ip) for ip, _ in IPS] == [f for _, f in IPS]
    prefixes = [r.p for r in df.select(ip_prefix(F.col("ip")).alias("p")).collect()]
    assert prefixes[0] == "4.4" and prefixes[3] is None


@pytest.mark.parametrize("n", [0, 1, 255, 2**31, 2**63 - 1, -1, -(2**63)])
def test_big_endian_counts_round_trip(spark, n):
    df = spark.createDataFrame([(n,)], "n bigint")
    row = df.select(long_to_bytes(F.col("n")).alias("b")).select("b", bytes_to_long(F.col("b")).alias("back")).first()
    assert bytes(row.b) == n.to_bytes(8, "big", signed=True)
    assert row.back == n


def test_only_eight_byte_values_hold_a_count(spark):
    # Made-up values: four bytes, null, and eight zero bytes.
    df = spark.createDataFrame([(bytearray(b"\x00\x00\x00\x05"),), (None,), (bytearray(8),)], "b binary")
    assert [r.v for r in df.select(bytes_to_long(F.col("b")).alias("v")).collect()] == [None, None, 0]


def test_csv_quotes_only_when_needed(spark):
    # A made-up row with a comma, a leading space, quotes and a null.
    df = spark.createDataFrame([(1, 'a,b', ' x', 'say "hi"', None)], "t bigint, a string, b string, c string, d string")
    line = df.select(csv_line(*[F.col(c) for c in df.columns]).alias("l")).first().l
    assert line == '1,"a,b", x,"say ""hi""",'


def test_console_template(spark):
    # A made-up record with a null key and a non-ASCII value.
    df = spark.createDataFrame([("t", 3, 7, None, "héllo")], "topic string, partition int, offset bigint, key string, value string")
    line = df.select(format_record().alias("l")).first().l
    assert line == "t [3] at offset 7: key : héllo (6 bytes)"


def test_key_value_split(spark):
    # Made-up lines for the separator rules.
    lines = [("f", 1, "k:v"), ("f", 2, "k:v:w"), ("f", 3, "nosep"), ("f", 4, ""), ("f", 5, ":v"), ("f", 6, " k : v \r")]
    df = spark.createDataFrame(lines, "file_name string, line_no bigint, value string")
    got = {r.line_no: (r.key, r.value) for r in split_key_value(df).collect()}
    assert got == {1: ("k", "v"), 2: ("k", "v:w"), 3: (None, "nosep"), 5: ("", "v"), 6: (" k ", " v \r")}
