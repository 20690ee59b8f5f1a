"""UTC hours and days of instants, whatever the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_hour(instant: str) -> Column:
    """The instant at which the UTC hour of ``instant`` began."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(instant) / 3600) * 3600)


def utc_day(instant: str) -> Column:
    """The UTC date of ``instant``."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(instant) / 86400).cast("int"))
