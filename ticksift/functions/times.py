"""Time parsing and conversion. Jobs run with the session time zone set to UTC."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Post times as the service writes them, after the weekday: 'Jan 30 03:04:05 +0000 2024'.
API_TIME = "MMM dd HH:mm:ss Z yyyy"
# The ISO form some records carry: '2024-01-30T03:04:05.000Z'.
ISO_TIME = "yyyy-MM-dd'T'HH:mm:ss.SSSX"


def status_time(text: Column) -> Column:
    """Parse a post or account creation time to a UTC timestamp.

    Accepts 'Tue Jan 30 03:04:05 +0000 2024' (the weekday is skipped, not
    checked) and '2024-01-30T03:04:05.000Z'; anything else gives null.
    """
    return F.coalesce(F.try_to_timestamp(F.substring(text, 5, 1 << 20), F.lit(API_TIME)),
                      F.try_to_timestamp(text, F.lit(ISO_TIME)))


def epoch_seconds(ts: Column) -> Column:
    """Whole epoch seconds of a timestamp, rounded down."""
    return F.floor(F.unix_micros(ts) / F.lit(1_000_000)).cast("bigint")


def utc_day(ts: Column) -> Column:
    """Calendar date of a timestamp in the session zone (UTC in every job)."""
    return F.to_date(ts)
