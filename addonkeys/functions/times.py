"""UTC time bucketing, independent of the session time zone."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import date_from_unix_date, expr, timestamp_micros

# Sentinel bounds for open-ended intervals when timestamps are compared as microseconds.
BEFORE_ALL, AFTER_ALL = -(2**63), 2**63 - 1


def to_micros(length: timedelta) -> int:
    """Convert a duration to microseconds, the unit of Spark timestamps."""
    return length // timedelta(microseconds=1)


def period_no(column: str, length: timedelta) -> Column:
    """Return the number of whole periods of the given length between the epoch and a timestamp."""
    epoch_micros = f"unix_micros(`{column}`)"
    period_micros = to_micros(length)
    return expr(
        f"({epoch_micros} - pmod({epoch_micros}, {period_micros})) div {period_micros}"
    )


def utc_date(column: str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(period_no(column, timedelta(days=1)).cast("int"))


def collect_utc_dates(df: DataFrame, column: str) -> set[date]:
    """Collect the distinct UTC dates of a timestamp column to the driver."""
    return {day for (day,) in df.select(utc_date(column)).distinct().collect()}


def utc_hour(column: str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    hour = timedelta(hours=1)
    return timestamp_micros(period_no(column, hour) * to_micros(hour))
