"""Time expressions.  All assume a UTC session (see ``session.use_utc``)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from chainline.constants import (
    EXPIRY_HOUR_LOCAL, MARKET_CLOSE_MINUTE, MARKET_OPEN_MINUTE, MARKET_ZONE)


def snap_interval(ts: Column) -> Column:
    """Round to the 5-minute mark, up from minute 3 of 5; seconds are ignored.

    floor((s + 120) / 300) * 300 equals floor((minute + 2) / 5) * 5 minutes for
    any second within the minute, so 14:32:59 -> 14:30 and 14:33:00 -> 14:35.
    """
    secs = F.unix_seconds(ts)
    return F.timestamp_seconds(F.floor((secs + F.lit(120)) / F.lit(300)) * F.lit(300))


def market_hours(ts: Column) -> Column:
    """True on Monday-Friday between 08:30 (inclusive) and 15:00 local market time.

    Daylight saving follows the zone database; holidays are ignored; null is false.
    """
    local = F.from_utc_timestamp(ts, MARKET_ZONE)
    minute = F.hour(local) * 60 + F.minute(local)
    weekday = F.dayofweek(local)  # 1 = Sunday ... 7 = Saturday
    return F.coalesce(
        weekday.between(2, 6)
        & (minute >= MARKET_OPEN_MINUTE)
        & (minute < MARKET_CLOSE_MINUTE),
        F.lit(False))


def expiry_instant(expiry: Column) -> Column:
    """15:00 market time on the expiry date, as a UTC instant."""
    local = F.to_timestamp(F.concat(F.date_format(expiry, "yyyy-MM-dd"),
                                    F.lit(f" {EXPIRY_HOUR_LOCAL:02d}:00:00")))
    return F.to_utc_timestamp(local, MARKET_ZONE)


def hours_to_expiry(expiry: Column, captured_at: Column) -> Column:
    """Whole hours from the (unsnapped) capture to expiry, halves to even."""
    micros = F.unix_micros(expiry_instant(expiry)) - F.unix_micros(captured_at)
    return F.bround(micros / F.lit(3_600_000_000.0), 0).cast("bigint")


def parse_expiry(key: Column) -> Column:
    """Date before the first colon of a ``YYYY-MM-DD:days`` key; null if not a date."""
    return F.try_to_date(F.substring_index(key, ":", 1), "yyyy-M-d")


def to_utc(text: Column) -> Column:
    """ISO-8601 text to a UTC instant; an offset or Z is honoured, none means UTC."""
    return F.try_to_timestamp(F.trim(text))


def utc_date(ts: Column) -> Column:
    return F.to_date(ts)
