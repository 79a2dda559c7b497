"""Date and timestamp parsing, and UTC date arithmetic."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat,
    concat_ws,
    date_from_unix_date,
    dayofmonth,
    lit,
    month,
    pmod,
    regexp_substr,
    replace,
    timestamp_micros,
    timestamp_millis,
    trim,
    trunc,
    try_to_date,
    unix_micros,
    when,
    year,
)

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND

_END_OF_YEAR_9999_MILLIS = 253_402_300_800_000

# Fast path for integer milliseconds well before the year 9999, which need no decimal cast.
_PLAIN_MILLIS_PATTERN = r"\A[0-9]{1,14}+\z"

_DATE_PATTERN = r"\A *(?!0000)([0-9]{4})(-?)([0-9]{2})\2([0-9]{2}) *\z"
_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_ISO_TIME_PATTERN = r"[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]++)?"
_ISO_ZONE_PATTERN = r"(?:Z|[+-][0-9]{2}:[0-9]{2})"


def parse_date(text: Column, other_formats: Sequence[str] = ()) -> Column:
    """Parse a date as ``YYYYMMDD``, ``YYYY-MM-DD`` or one of ``other_formats``.

    ``other_formats`` holds Spark datetime patterns such as ``MM/dd/yyyy``. Unrecognised formats
    and invalid dates return null.
    """
    digits = replace(trim(text), lit("-"))
    parts = digits.substr(1, 4), digits.substr(5, 2), digits.substr(7, 2)
    iso_date = when(text.rlike(_DATE_PATTERN), concat_ws("-", *parts))
    fallbacks = (try_to_date(trim(text), pattern) for pattern in other_formats)
    return coalesce(iso_date.try_cast("date"), *fallbacks)


def parse_timestamp(text: Column) -> Column:
    """Parse an ISO date or timestamp, defaulting to UTC if there is no time zone."""
    text = trim(text)
    text_with_zone = (
        when(
            text.rlike(rf"{_ISO_DATE_PATTERN}{_ISO_TIME_PATTERN}{_ISO_ZONE_PATTERN}\z"),
            text,
        )
        .when(
            text.rlike(rf"{_ISO_DATE_PATTERN}{_ISO_TIME_PATTERN}\z"),
            concat(text, lit("Z")),
        )
        .when(text.rlike(rf"{_ISO_DATE_PATTERN}\z"), concat(text, lit("T00:00:00Z")))
    )
    return text_with_zone.try_cast("timestamp")


def parse_epoch_millis(text: Column) -> Column:
    """Parse unsigned epoch milliseconds exactly, truncating to microsecond precision.

    Signs, exponents, commas and timestamps after the year 9999 return null.
    """
    truncate_pattern = lit(r"\A[0-9]++(?:\.[0-9]{1,3}+)?+(?=[0-9]*+\z)")
    millis = regexp_substr(trim(text), truncate_pattern).try_cast("decimal(18,3)")
    timestamp = timestamp_micros((millis * 1000).cast("bigint"))
    fast_path = when(
        text.rlike(_PLAIN_MILLIS_PATTERN), timestamp_millis(text.try_cast("bigint"))
    )
    return fast_path.when(millis < _END_OF_YEAR_9999_MILLIS, timestamp)


def floor_divide(dividend: Column, divisor: int) -> Column:
    """Divide and round towards negative infinity, without converting to floating point."""
    return call_function("div", dividend - pmod(dividend, lit(divisor)), lit(divisor))


def utc_date(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor_divide(unix_micros(instant), MICROS_PER_DAY).cast("int")
    )


def month_start(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date_col, "month")


def to_date_key(date_col: Column | str) -> Column:
    """Convert a date to the integer ``YYYYMMDD`` key of the date dimension."""
    return year(date_col) * 10_000 + month(date_col) * 100 + dayofmonth(date_col)
