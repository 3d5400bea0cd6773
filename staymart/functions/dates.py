"""Date and time helpers. Parsing and formatting use UTC, regardless of the session time zone."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_repeat,
    col,
    current_timestamp,
    date_add,
    date_from_unix_date,
    dayofmonth,
    expr,
    floor,
    get,
    lit,
    month,
    timestamp_add,
    timestamp_seconds,
    transform,
    trunc,
    unix_seconds,
    weekday,
    when,
    year,
)

from staymart.vocabulary import PEAK_HOLIDAY_DATES, WEEKDAYS, WEEKEND

SECONDS_PER_DAY = 86_400

# Stricter than Spark's casts, which also accept padding, trailing text, partial dates and year 0.
DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"
TIMESTAMP_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"

# Counting seconds from a TIMESTAMP_NTZ epoch makes conversions independent of the session zone.
_EPOCH = "TIMESTAMP_NTZ '1970-01-01'"


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def parse_date(text: Column | str) -> Column:
    """Parse a yyyy-MM-dd date, allowing a single-digit month or day. Return null if invalid."""
    text = _to_column(text)
    return when(text.rlike(DATE_PATTERN), text.try_cast("date"))


def parse_timestamp(text: Column | str) -> Column:
    """Parse a UTC timestamp in strict yyyy-MM-dd HH:mm:ss format. Return null if invalid."""
    text = _to_column(text)
    timestamp_ntz = when(text.rlike(TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))
    return timestamp_seconds((timestamp_ntz - expr(_EPOCH)).cast("long"))


def format_date(day: Column | str) -> Column:
    """Format a date as yyyy-MM-dd."""
    return _to_column(day).cast("string")


def stamp_time(time: Column | str | None = None) -> Column:
    """Format a timestamp (default: now) as yyyy-MM-dd HH:mm:ss in UTC, truncated to seconds."""
    seconds = unix_seconds(current_timestamp() if time is None else time)
    return timestamp_add("SECOND", seconds, expr(_EPOCH)).cast("string")


def utc_day(time: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(floor(unix_seconds(time) / SECONDS_PER_DAY).cast("int"))


def week_start(time: Column | str) -> Column:
    """Return the Monday that starts the timestamp's UTC week."""
    return trunc(utc_day(time), "week")


def date_series(start_date: date, num_days: int) -> Column:
    """Return an array of ``num_days`` consecutive dates beginning at ``start_date``."""
    return transform(
        array_repeat(lit(start_date), num_days), lambda day, i: date_add(day, i)
    )


def date_parts(day: Column | str) -> list[Column]:
    """Extract the ``day_of_month``, ``month`` and ``year`` columns from a date."""
    extractors = {"day_of_month": dayofmonth, "month": month, "year": year}
    return [
        extract(day).cast("long").alias(name) for name, extract in extractors.items()
    ]


def weekday_label(day: Column | str, labels: Sequence[str] = WEEKDAYS) -> Column:
    """Return the date's weekday label, given seven labels starting with Monday."""
    return get(lit(list(labels)), weekday(day))


def is_weekend_day(day: Column | str) -> Column:
    """Return whether the date falls on a Saturday or Sunday."""
    return weekday(day) >= 5


def is_weekend_label(label: Column | str, weekend: Sequence[str] = WEEKEND) -> Column:
    """Return whether the label is a weekend day, or null for null input."""
    return _to_column(label).isin(*weekend)


def is_peak_holiday(
    day: Column | str, holidays: Sequence[date] = PEAK_HOLIDAY_DATES
) -> Column:
    """Return whether the date is in ``holidays``, or null for null input."""
    day = _to_column(day)
    return when(day.isNotNull(), day.isin(*holidays))
