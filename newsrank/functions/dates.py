"""Date parsing for article dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_compact_date(text) -> Column:
    """Remove every '-' and read the rest as an eight-digit ``yyyyMMdd`` date.

    '2022-08-14' and '20220814' both give 2022-08-14; slashes, times,
    impossible dates, free text and nulls give null instead of failing.
    """
    digits = F.regexp_replace(_col(text), "-", "")
    return F.when(
        digits.rlike("^[0-9]{8}$"), F.try_to_date(digits, "yyyyMMdd")
    )


def monday_of(date) -> Column:
    """The Monday on or before a date."""
    return F.date_trunc("week", _col(date)).cast("date")


def utc_date(timestamp) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    micros_per_day = 86_400_000_000
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(timestamp)) / F.lit(micros_per_day)).cast("int"))
