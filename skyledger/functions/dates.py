"""Helpers for dates, lookback windows and time buckets, all independent of the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import date_format, date_sub, expr, floor, lit, trunc, when

# The weather archive lags by five days; a load requests thirty days by default.
ARCHIVE_LAG_DAYS = 5
DEFAULT_LOOKBACK_DAYS = 30


def date_from_text(text: Column) -> Column:
    """Parse a valid date in strict yyyy-MM-dd format; return null for anything else."""
    return when(text.rlike(r"\A(?!0000)\d{4}-\d\d-\d\d\z"), text.try_cast("date"))


def format_iso_date(date: Column | str) -> Column:
    return date_format(date, "yyyy-MM-dd")


def month_start(date: Column | str) -> Column:
    """Truncate ``date`` to the first day of the month."""
    return trunc(date, "month")


def validate_lookback(days: int) -> int:
    """Return ``days``, or raise ``ValueError`` if the lookback is less than one day."""
    if days < 1:
        raise ValueError(f"the look-back must be at least one day, not {days}")
    return days


def lookback_window(as_of: Column, days: Column | int) -> tuple[Column, Column]:
    """Return the inclusive start and end dates of the latest ``days`` days available in the archive on ``as_of``."""
    end_date = date_sub(as_of, ARCHIVE_LAG_DAYS)
    return date_sub(end_date, days - 1), end_date


def time_bucket(timestamp_col: str, interval: timedelta) -> Column:
    """Return the index of the time bucket of length ``interval`` that contains ``timestamp_col``."""
    epoch_seconds = expr(
        f"bigint({timestamp_col} - TIMESTAMP_NTZ '1970-01-01 00:00:00')"
    )
    return floor(epoch_seconds / interval.total_seconds())


def timestamp_literal(timestamp: datetime) -> Column:
    """Convert a naive datetime to a ``timestamp_ntz`` literal."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, truncated to seconds."""
    return datetime.now(UTC).replace(microsecond=0, tzinfo=None)
