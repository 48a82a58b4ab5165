"""Truncate timestamps to UTC dates and hours, regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    timestamp_seconds,
    unix_seconds,
)

_HOUR = 3600
_DAY = 24 * _HOUR


def _periods_since_epoch(timestamp: Column | str, period_seconds: int) -> Column:
    return floor(unix_seconds(timestamp) / period_seconds)


def utc_date(timestamp: Column | str) -> Column:
    return date_from_unix_date(_periods_since_epoch(timestamp, _DAY).cast("int"))


def utc_hour(timestamp: Column | str) -> Column:
    return timestamp_seconds(_periods_since_epoch(timestamp, _HOUR) * _HOUR)
