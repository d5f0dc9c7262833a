"""Timestamp parsing and formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted wire format: a date, optionally followed by 'T' or a space, a time, an optional
# fraction and an optional zone ('Z' or +-HH:MM).  Text without a zone is UTC.
WIRE_TIMESTAMP = (
    r"^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2}:\d{2})(?:\.(\d+))?(Z|[+-]\d{2}:\d{2})?)?$"
)
ISO_SECONDS = "yyyy-MM-dd'T'HH:mm:ss'Z'"


def parse_wire_timestamp(text: Column) -> Column:
    """Parse wire text into a timestamp; anything else, including impossible dates, is null.

    The pattern check fixes the accepted shapes; the timestamp cast then does the
    calendar check.  Text without a zone gets an explicit ``Z`` so that it is read as
    UTC whatever the session zone.
    """
    date_only = F.length(text) == 10
    zoned = text.endswith("Z") | F.substring(text, -6, 1).isin("+", "-")
    explicit = (F.when(date_only, F.concat(text, F.lit("T00:00:00Z")))
                .when(zoned, text).otherwise(F.concat(text, F.lit("Z"))))
    return F.when(text.rlike(WIRE_TIMESTAMP), explicit.try_cast("timestamp"))


def epoch_seconds(ts: Column) -> Column:
    """Fractional seconds since the epoch, exact to the microsecond."""
    return F.unix_micros(ts) / F.lit(1_000_000.0)


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in fractional seconds."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)


def epoch_bucket(ts: Column, seconds: int) -> Column:
    """Index of the epoch-aligned bucket of ``seconds`` that holds ``ts``."""
    return F.floor(F.unix_micros(ts) / F.lit(seconds * 1_000_000)).cast("long")


def bucket_start(ts: Column, seconds: int) -> Column:
    return F.timestamp_micros(epoch_bucket(ts, seconds) * F.lit(seconds * 1_000_000))


def utc_date(ts: Column) -> Column:
    """Calendar date of ``ts`` in UTC, whatever the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def iso_seconds(ts: Column) -> Column:
    """``yyyy-MM-ddTHH:mm:ssZ`` text, fraction dropped (the session zone must be UTC)."""
    return F.date_format(ts, ISO_SECONDS)
