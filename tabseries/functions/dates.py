"""Strict ISO 8601 parsing, formatting and calendar fields, independent of the session time zone."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    left,
    length,
    lit,
    month,
    quarter,
    right,
    rpad,
    substring_index,
    translate,
    trunc,
    weekday,
    weekofyear,
    when,
)

from tabseries.frames import ColumnOrName, as_column

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"\d\d:\d\d:\d\d(?:\.\d+)?"
_OFFSET_PATTERN = r"(?:Z|[+-](?:[01]\d|2[0-3]):[0-5]\d)"
_OFFSET_LENGTH = len("+HH:MM")

_SATURDAY = 5

DateLike = date | str


def parse_iso_date(text: ColumnOrName) -> Column:
    """Parse a strict YYYY-MM-DD string, returning null if it is not a valid date."""
    text = as_column(text)
    return when(text.rlike(rf"\A{_DATE_PATTERN}\z"), text.try_cast("date"))


def parse_utc_timestamp(text: ColumnOrName) -> Column:
    """Parse an ISO timestamp ending in `Z` or an offset into a `timestamp_ntz` in UTC."""
    text = as_column(text)
    is_utc = text.endswith("Z")
    local_time = left(text, length(text) - when(is_utc, 1).otherwise(_OFFSET_LENGTH))
    offset = when(is_utc, "+00:00").otherwise(right(text, lit(_OFFSET_LENGTH)))
    utc_time = local_time.try_cast("timestamp_ntz") - offset.try_cast(
        "interval hour to minute"
    )
    return when(
        text.rlike(rf"\A{_DATE_PATTERN}T{_TIME_PATTERN}{_OFFSET_PATTERN}\z"), utc_time
    )


def format_iso_timestamp(timestamp: ColumnOrName) -> Column:
    """Format a `timestamp_ntz` as YYYY-MM-DDTHH:MM:SS, with six-digit microseconds if nonzero."""
    text = translate(as_column(timestamp).cast("string"), " ", "T")
    fraction = rpad(substring_index(text, ".", -1), 6, "0")
    padded = concat_ws(".", substring_index(text, ".", 1), fraction)
    return when(text.contains("."), padded).otherwise(text)


def month_start(date_col: ColumnOrName) -> Column:
    return trunc(date_col, "month")


def calendar_fields(date_col: ColumnOrName) -> dict[str, Column]:
    """Extract the weekday (Monday is 0), weekend flag, ISO week, month and quarter of a date."""
    return {
        "day_of_week": weekday(date_col),
        "is_weekend": (weekday(date_col) >= _SATURDAY).cast("int"),
        "week_of_year": weekofyear(date_col),
        "month": month(date_col),
        "quarter": quarter(date_col),
    }


def parse_date(value: DateLike) -> date:
    """Parse a date parameter given as a date, a YYYY-MM-DD string or a timestamp."""
    try:
        parsed = datetime.fromisoformat(str(value)).date()
    except ValueError:
        parsed = None
    if parsed is None or not str(value).startswith(parsed.isoformat()):
        raise ValueError(f"{value!r} is not a date of the form YYYY-MM-DD")
    return parsed


def parse_date_range(start: DateLike, end: DateLike) -> tuple[date, date]:
    """Parse an inclusive date range, raising `ValueError` if `start` is after `end`."""
    start_date = parse_date(start)
    end_date = parse_date(end)
    if start_date > end_date:
        raise ValueError(
            f"the start date {start_date} is after the end date {end_date}"
        )
    return start_date, end_date
