"""Calendar buckets of timestamps in UTC, whatever the session time zone is."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reviewlens.functions.text import col_of


def utc_day(ts: str | Column) -> Column:
    """The UTC calendar date of an instant, from its epoch seconds."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(col_of(ts)) / 86400).cast("int"))


def utc_hour(ts: str | Column) -> Column:
    """The instant truncated to the start of its UTC hour."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(col_of(ts)) / 3600) * 3600)
