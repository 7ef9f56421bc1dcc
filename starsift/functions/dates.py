"""Date helpers that are independent of the session time zone. Review dates are strings with no time zone."""

import datetime
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches yyyy-MM-ddTHH:mm:ss with a valid time of day. The cast validates the calendar date.
_DATE_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
)
_SECONDS_PER_DAY = 86_400


def review_day(column: str = "date") -> Column:
    """Parse a ``yyyy-MM-ddTHH:mm:ss`` string column to a date, returning null for invalid timestamps."""
    date_str = F.col(column)
    return F.when(date_str.rlike(_DATE_PATTERN), date_str.try_cast("date"))


def review_epoch_seconds(column: str = "date") -> Column:
    """Convert a timestamp string, interpreted as UTC, to Unix epoch seconds. Invalid values return null."""
    timestamp = F.when(
        review_day(column).isNotNull(), F.col(column).try_cast("timestamp_ntz")
    )
    return F.timestamp_diff(
        "SECOND", F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'"), timestamp
    )


def iso_year(day: Column) -> Column:
    """Return the ISO week-numbering year of a date, e.g. 2025 for 2024-12-30."""
    return F.extract(F.lit("YEAROFWEEK"), day)


def utc_day(column: str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(column) / _SECONDS_PER_DAY).cast("int")
    )


def utc_hour(column: str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(column) / 3600) * 3600)


def parse_day(day: datetime.date | str) -> datetime.date:
    """Convert a job parameter to a date. Strings must be valid ``YYYY-MM-DD`` dates."""
    if isinstance(day, datetime.datetime):
        return day.date()
    if isinstance(day, datetime.date):
        return day
    if not isinstance(day, str) or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", day):
        raise ValueError(f"a day must be given as YYYY-MM-DD, got {day!r}")
    return datetime.date.fromisoformat(day)


def validate_iso_week(week: int) -> int:
    """Validate that ``week`` is an integer from 1 to 53 and return it."""
    if isinstance(week, bool) or not isinstance(week, int) or not 1 <= week <= 53:
        raise ValueError(f"an ISO week must be a number from 1 to 53, got {week!r}")
    return week
