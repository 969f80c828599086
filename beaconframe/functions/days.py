"""Date and timestamp helpers. A day is a ``yyyyMMdd`` string, and all timestamps are UTC."""

import re
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400
MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE

# Spark's casts accept many formats, so validate the exact format before casting.
_DAY_PATTERN = r"\A[0-9]{8}\z"
_ALWAYS_VALID_DAY_PATTERN = r"\A[0-9]{4}(?:0[1-9]|1[0-2])(?:0[1-9]|1[0-9]|2[0-8])\z"
_CLIENT_TIME_PATTERN = (
    r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z\z"
)
_EXPORT_TIME_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def parse_day(day: Column | str) -> Column:
    """Parse a ``yyyyMMdd`` string, returning null unless it is eight digits that form a valid date."""
    iso_date = F.concat_ws(
        "-", F.substring(day, 1, 4), F.substring(day, 5, 2), F.substring(day, 7, 2)
    )
    return F.when(F.regexp_like(day, F.lit(_DAY_PATTERN)), iso_date.try_cast("date"))


def is_valid_day(day: Column | str) -> Column:
    """Return whether ``parse_day`` would succeed. A regex fast path avoids parsing days 1-28 of a month."""
    return F.isnotnull(day) & (
        F.regexp_like(day, F.lit(_ALWAYS_VALID_DAY_PATTERN))
        | F.isnotnull(parse_day(day))
    )


def format_day(value: Column) -> Column:
    """Format a date as ``yyyyMMdd``."""
    return F.replace(value.cast("string"), F.lit("-"))


def week_start(value: Column) -> Column:
    """Return the Monday on or before a date."""
    return F.trunc(value, "week")


def utc_date(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def parse_client_time(text: Column) -> Column:
    """A time written exactly like ``2017-02-11T09:30:00.000Z``; null for anything else."""
    return F.when(text.rlike(_CLIENT_TIME_PATTERN), text.try_cast("timestamp"))


def export_day(text: Column) -> Column:
    """The day of a time written exactly like ``2017-02-11 09:30:00``; null for anything else."""
    return F.when(
        text.rlike(_EXPORT_TIME_PATTERN),
        format_day(text.try_cast("timestamp_ntz").cast("date")),
    )


def yesterday(today: date | None = None) -> str:
    """Return the last complete UTC day, the default for scheduled loads."""
    return f"{(today or datetime.now(timezone.utc).date()) - timedelta(days=1):%Y%m%d}"


def validate_day(day: str) -> str:
    """Validate and return a ``yyyyMMdd`` string, so that a typo never ends up in a partition path."""
    if not re.fullmatch("[0-9]{8}", day):
        raise ValueError(f"a day is written as yyyyMMdd, not {day!r}")
    date.fromisoformat(day)
    return day
