"""Fixed-width big-endian integers inside binary values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def long_to_bytes(n: Column) -> Column:
    """A bigint as exactly 8 big-endian bytes (two's complement for negatives)."""
    return F.unhex(F.lpad(F.hex(n.cast("bigint")), 16, "0"))


def bytes_to_long(b: Column) -> Column:
    """An 8-byte big-endian signed integer; null for null or any other length."""
    return F.when(F.octet_length(b) == 8, F.conv(F.hex(b), 16, -10).cast("bigint"))
