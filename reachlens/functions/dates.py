"""Calendar months of timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_month(timestamp: str) -> Column:
    """The first day of the month of a timestamp column in UTC, whatever the session's time zone."""
    # Whole days since 1970 don't depend on a time zone.
    days = F.floor(F.unix_micros(timestamp) / 86_400_000_000).cast("int")
    return F.trunc(F.date_from_unix_date(days), "month").cast("date")
