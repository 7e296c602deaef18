"""Column expressions for install facts: store keys, ages and lifetimes."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Store keys are this prefix followed by the device id, exactly as stored.
KEY_PREFIX = "sp:1:"
#: Lifetime of a membership key after its newest install: 365 days, in seconds.
RETENTION_SECONDS = 31_536_000


def to_utc(value: str | datetime) -> datetime:
    """Text such as ``2026-01-01 00:00:00`` (or a datetime) as an aware UTC datetime."""
    if isinstance(value, str):
        value = datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    return value.astimezone(timezone.utc)


def instant(value: str | datetime | Column) -> Column:
    """A timestamp literal for a UTC instant, independent of the session time zone.

    Text without a zone is read as UTC; a column is returned unchanged.
    """
    if isinstance(value, Column):
        return value
    return F.lit(to_utc(value)).cast("timestamp")


def age_seconds(ts: Column, as_of) -> Column:
    """Whole-second boundaries crossed from ``ts`` to ``as_of``.

    Both instants are reduced to whole seconds since the epoch before subtracting, so an
    event at 00:00:00.9 is one second old at 00:00:01.1.
    """
    return F.unix_seconds(instant(as_of)) - F.unix_seconds(ts)


def store_key(dev_id: Column, prefix: str = KEY_PREFIX) -> Column:
    """The store key of a device: the prefix followed by the device id, case and spaces kept."""
    return F.concat(F.lit(prefix), dev_id)


def ttl_seconds(ts: Column, as_of, retention: int = RETENTION_SECONDS) -> Column:
    """Remaining lifetime of an install at ``as_of``: retention minus its age (may be <= 0)."""
    return F.lit(retention).cast("bigint") - age_seconds(ts, as_of)


def expiry_of(ts: Column, retention: int = RETENTION_SECONDS) -> Column:
    """Expiry an install asks for: its time with the fraction dropped, plus the retention."""
    return F.timestamp_seconds(F.unix_seconds(ts) + F.lit(retention))


def in_range(ts: Column, start, end) -> Column:
    """``start <= ts < end``: adjacent ranges never share a row; null times never match."""
    return (ts >= instant(start)) & (ts < instant(end))


def has_keys(*cols: Column) -> Column:
    """All given columns are not null (empty strings and white space count as present)."""
    cond = cols[0].isNotNull()
    for c in cols[1:]:
        cond = cond & c.isNotNull()
    return cond
