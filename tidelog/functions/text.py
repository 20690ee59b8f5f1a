"""Text renderings of records: CSV lines, JSON values and console lines."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# CSV as a spreadsheet reads it: quote only when needed, double inner quotes,
# keep surrounding spaces, and write null as an empty field.
CSV_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
}


def csv_line(*cols: Column) -> Column:
    """One headerless CSV line of the given columns, in order."""
    return F.to_csv(F.struct(*cols), CSV_OPTIONS)


def json_object(*cols: Column) -> Column:
    """A JSON object of the given (named) columns; null fields are left out."""
    return F.to_json(F.struct(*cols))


# Default console template: topic [partition] at offset N: key K: V (S bytes)
DEFAULT_RECORD_TEMPLATE = "{topic} [{partition}] at offset {offset}: key {key}: {value} ({value_size} bytes)"


def format_record(template: str = DEFAULT_RECORD_TEMPLATE) -> Column:
    """Render a record as text from a ``str.format``-style template.

    Placeholders name envelope columns (``topic``, ``partition``, ``offset``,
    ``timestamp``, ``key``, ``value``) or ``value_size`` / ``key_size`` (UTF-8
    bytes).  Nulls print as empty text and have size 0; numbers are plain
    decimals.  The template is compiled into one ``concat`` expression.
    """
    parts: list[Column] = []
    for literal, field, _spec, _conv in string.Formatter().parse(template):
        if literal:
            parts.append(F.lit(literal))
        if field is None:
            continue
        if field.endswith("_size"):
            parts.append(F.coalesce(F.octet_length(F.col(field[: -len("_size")])), F.lit(0)).cast("string"))
        else:
            parts.append(F.coalesce(F.col(field).cast("string"), F.lit("")))
    return F.concat(*parts) if parts else F.lit("")
