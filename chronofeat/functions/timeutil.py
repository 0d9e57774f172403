"""Time helpers that do not depend on the session time zone.

All instants are Spark TIMESTAMP (UTC instants). Arithmetic is done on
``unix_micros`` so durations are exact fixed lengths, never calendar intervals.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from chronofeat.functions.featureset import DAY_US


def utc(value: str | datetime) -> datetime:
    """Parse 'YYYY-MM-DD[ HH:MM:SS[.ffffff]]' (naive means UTC) into an aware datetime."""
    if isinstance(value, datetime):
        dt = value
    else:
        dt = datetime.fromisoformat(value.strip().replace("T", " ").replace("Z", "+00:00"))
    if dt.tzinfo is None:
        return dt.replace(tzinfo=timezone.utc)
    return dt.astimezone(timezone.utc)


def ts_lit(value: str | datetime) -> Column:
    """A TIMESTAMP literal for an instant; naive input means UTC."""
    return F.lit(utc(value)).cast("timestamp")


def micros_of(value: str | datetime) -> int:
    dt = utc(value)
    epoch = datetime(1970, 1, 1, tzinfo=timezone.utc)
    delta = dt - epoch
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def all_midnights(times: Sequence[str | datetime]) -> bool:
    return all(micros_of(t) % DAY_US == 0 for t in times)


def floor_div(x: Column, d: int) -> Column:
    """Exact floor division of a bigint column by a positive constant."""
    return ((x - F.pmod(x, F.lit(d))) / F.lit(d)).cast("bigint")


def ceil_div(x: Column, d: int) -> Column:
    """Exact ceiling division of a bigint column by a positive constant."""
    return -floor_div(-x, d)


def utc_date(ts: Column) -> Column:
    """UTC calendar date of an instant, independent of the session time zone."""
    return F.date_from_unix_date(floor_div(F.unix_micros(ts), DAY_US).cast("int"))


def daily_midnights(start: str | datetime, end: str | datetime) -> list[datetime]:
    """Every UTC midnight from start to end inclusive."""
    s, e = utc(start), utc(end)
    out = []
    cur = s
    while cur <= e:
        out.append(cur)
        cur = datetime.fromtimestamp(cur.timestamp() + 86_400, tz=timezone.utc)
    return out
