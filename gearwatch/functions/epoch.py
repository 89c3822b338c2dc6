"""Epoch-millisecond time arithmetic; times stay BIGINT columns so replays repeat exactly."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE_MS = 60_000
HOUR_MS = 3_600_000
DAY_MS = 86_400_000


def floor_ms(ts_ms: Column, size_ms: int) -> Column:
    """Start of the epoch-aligned window of ``size_ms`` holding ``ts_ms``."""
    return ts_ms - F.pmod(ts_ms, F.lit(size_ms).cast("bigint"))


def utc_date(ts_ms: Column) -> Column:
    """UTC calendar date of an epoch-ms time, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(ts_ms / DAY_MS).cast("int"))


def to_ms(ts: Column) -> Column:
    """Epoch milliseconds of a TIMESTAMP."""
    return F.unix_millis(ts)
