"""Click event payloads: parsing, validity and derived labels.

A click record's value is a JSON object with the fields
``timestamp, ip, user, action, domain, campaign, cost``.  Parsing follows
one rule everywhere:

- a null, empty or malformed value (truncated, not an object, unquoted
  names, ``null``) gives all-null fields and is invalid;
- inside a well-formed object, a field that is missing, JSON null or of the
  wrong JSON type (a quoted number for ``cost``, a number for ``ip``) is
  null; the other fields keep their values;
- a record is *valid* when the value is a well-formed object and every one
  of the seven fields that is present and not null has its declared type.

Everything here is a JVM-side expression, so it stays inside whole-stage
code generation and works the same on batch and streaming DataFrames.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CLICK_FIELDS = ["timestamp", "ip", "user", "action", "domain", "campaign", "cost"]
STRING_FIELDS = ["ip", "user", "action", "domain", "campaign"]
CLICK_TYPES = {
    "timestamp": "bigint",
    "ip": "string",
    "user": "string",
    "action": "string",
    "domain": "string",
    "campaign": "string",
    "cost": "int",
}
UNKNOWN_ACTION = "unknown"

_CORRUPT = "_corrupt_record"
# Strict JSON: no single quotes, unquoted names, comments or NaN literals.
STRICT_JSON = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": _CORRUPT,
    "allowSingleQuotes": "false",
    "allowUnquotedFieldNames": "false",
    "allowComments": "false",
    "allowNonNumericNumbers": "false",
}


def _parse_schema(fields: list[str], variant_strings: bool) -> str:
    kind = lambda f: "VARIANT" if (variant_strings and f in STRING_FIELDS) else CLICK_TYPES[f].upper()
    return ", ".join([*(f"`{f}` {kind(f)}" for f in fields), f"`{_CORRUPT}` STRING"])


def nothing_follows(value: Column) -> Column:
    """False if text follows a JSON object in ``value``."""
    # Spark's reader stops at the end of the first object.  If the first closing brace is also the last character, nothing can
    # follow, which holds for nearly all records.  The others must parse inside two frames: text that breaks out of an
    # object breaks an array, and the other way round.
    # Each frame is read once and only where needed: Spark evaluates what occurs twice for every row.
    def fits(before: str, after: str) -> Column:
        framed = F.concat(F.lit('{"v":' + before), value, F.lit(after + ',"_end":1}'))
        return F.from_json(framed, "_end INT", STRICT_JSON)["_end"] == 1

    closed_last = F.octet_length(F.substring_index(value, "}", 1)) + 1 == F.octet_length(value)
    return F.when(closed_last, True).otherwise(fits("", "") & fits("[", "]"))


def _looks_non_string(text: Column) -> Column:
    # Spark's string reader renders a non-string JSON token as its JSON text
    # (123, -4.5, true, {...}, [...]).  Only such texts need the exact check.
    # A number starts with '-' or a digit and has at most one '.', so an IP
    # such as 1.2.3.4 passes untouched.  Most texts start with a letter and fail the first comparison.
    numeric = (text < ":") & ((text >= "0") | text.startswith("-")) & (F.substring_index(text, ".", 2) == text)
    return numeric | text.startswith("{") | text.startswith("[") | text.isin("true", "false")


def with_click_fields(
    df: DataFrame,
    value: str = "value",
    fields: list[str] | None = None,
    validity: bool = False,
    valid_col: str = "is_valid",
    barrier: bool | None = None,
) -> DataFrame:
    """Add the parsed click fields (and optionally ``is_valid``) as columns.

    Only the requested fields are parsed, except that validity needs all
    seven.  String fields are first read as text; the rare text that could
    stand for a non-string token (a number, ``true``, an object) is checked
    exactly by re-reading that record's fields as VARIANT, which tells a
    JSON string from any other token.  Existing columns are kept in front.
    """
    fields = list(CLICK_FIELDS if fields is None else fields)
    parse_fields = CLICK_FIELDS if validity else [f for f in CLICK_FIELDS if f in fields]
    checked = [f for f in parse_fields if f in STRING_FIELDS]
    text, exact = "_click_text", "_click_exact"
    keep = [c for c in df.columns if c not in fields and c != valid_col]
    parse = F.from_json(value, _parse_schema(parse_fields, False), STRICT_JSON)
    parsed = df.withColumn(text, F.when(nothing_follows(F.col(value)), parse))
    p, v = F.col(text), F.col(exact)
    if checked:
        again = F.from_json(value, _parse_schema(checked, True), STRICT_JSON)
        parsed = parsed.withColumn(exact, F.when(reduce(or_, [_looks_non_string(p[f]) for f in checked]), again))

    def typed(f: str) -> Column:
        if f not in STRING_FIELDS:
            return p[f]
        return F.when(v.isNull(), p[f]).when(F.schema_of_variant(v[f]) == "STRING", F.variant_get(v[f], "$", "string"))

    out = [F.col(c) for c in keep]
    out += [typed(f).alias(f) for f in fields]
    if validity:
        kinds = F.array(*[F.schema_of_variant(v[f]) for f in checked])  # null for a missing field, VOID for JSON null
        ok = p.isNotNull() & p[_CORRUPT].isNull() & (v.isNull() | (F.size(F.array_except(kinds, F.array(F.lit("STRING"), F.lit("VOID"), F.lit(None)))) == 0))
        out.append(F.coalesce(ok, F.lit(False)).alias(valid_col))
    # Emit the row through a one-element generator.  Catalyst pushes filters
    # through projections by inlining them, which would re-run the JSON parse
    # inside every filter on these columns; it does not push a filter on
    # generated columns below the generator, so the parse runs once.
    # Used by default with validity, whose column is nearly always filtered on.
    if validity if barrier is None else barrier:
        return parsed.select(F.inline(F.array(F.struct(*out))))
    return parsed.select(*out)


def action_label(valid: Column, action: Column) -> Column:
    """The action of a valid record, or ``unknown`` when invalid, null or empty."""
    return F.when(valid & action.isNotNull() & (action != ""), action).otherwise(F.lit(UNKNOWN_ACTION))


def ip_prefix(ip: Column) -> Column:
    """First two dot-separated parts of an IP with exactly four parts, else null.

    Parts are textual: ``4.4.a.b`` gives ``4.4`` and ``4.4.1.`` (four parts, the
    last empty) gives ``4.4``; ``4.4.1`` and ``4.4.1.2.`` give null.
    """
    dots = F.length(ip) - F.length(F.replace(ip, F.lit("."), F.lit("")))
    return F.when(dots == 3, F.substring_index(ip, ".", 2))


# Two-part IP prefixes screened by default.
DEFAULT_BLOCKED_PREFIXES = ["3.3", "4.4"]


def is_blocked_ip(ip: Column, prefixes: list[str] | None = None) -> Column:
    """True when the IP has four parts and its two-part prefix is listed; never null."""
    prefixes = DEFAULT_BLOCKED_PREFIXES if prefixes is None else list(prefixes)
    return F.coalesce(ip_prefix(ip).isin(prefixes), F.lit(False))


def may_hold_prefix(value: Column, prefixes: list[str]) -> Column:
    """False if no IP in the payload ``value`` can have one of the prefixes; a text search, far cheaper than a parse.

    A prefix stands in the payload as it is, unless JSON escapes some of its characters with a backslash.
    """
    return reduce(or_, [value.contains(F.lit(text)) for text in ["\\", *prefixes]])


def metric_name(key: Column, prefix: str = "traffic.") -> Column:
    """Metric name for a record key: the prefix, then the key with '.' as '_'."""
    return F.concat(F.lit(prefix), F.translate(key, ".", "_"))
