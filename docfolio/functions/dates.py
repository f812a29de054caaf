"""UTC date and timestamp helpers that are independent of the session and system time zones."""

from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    struct,
    to_csv,
    trunc,
    unix_seconds,
    when,
)

SECONDS_PER_DAY = 86_400

# Spark read/write options for ISO-8601 UTC timestamps with microsecond precision.
UTC_TEXT_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


def utc_day(instant: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(instant) / SECONDS_PER_DAY).cast("int")
    )


def format_utc_timestamp(instant: Column) -> Column:
    """Format a timestamp as an ISO-8601 UTC string with microsecond precision."""
    return when(instant.isNotNull(), to_csv(struct(instant), UTC_TEXT_OPTIONS))


def month_start(day: Column) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(day, "month")


def parse_timestamp(value: str | date | datetime) -> datetime:
    """Convert an ISO-8601 string, date or datetime to a timezone-aware datetime. Naive values are treated as UTC."""
    parsed = datetime.fromisoformat(
        value if isinstance(value, str) else value.isoformat()
    )
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=timezone.utc)


def next_month(month: date) -> date:
    """Return the first day of the following month."""
    return date(month.year + month.month // 12, month.month % 12 + 1, 1)


def month_range(first: str, last: str) -> list[date]:
    """Return the first day of each month from ``first`` to ``last`` inclusive, both given as ``YYYY-MM``."""
    month = date.fromisoformat(f"{first}-01")
    end = date.fromisoformat(f"{last}-01")
    if month > end:
        raise ValueError(f"The first month, {first}, lies after the last, {last}.")
    months = []
    while month <= end:
        months.append(month)
        month = next_month(month)
    return months
