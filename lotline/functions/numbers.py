"""Exact parsing of numbers from strings. Unparseable values become null."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    lit,
    regexp_replace,
    replace,
    substring_index,
    when,
)

_MANTISSA_PATTERN = r"(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)"

# Spark expands exponents before casting, so extreme ones are handled by regex instead:
# a zero mantissa or a very large negative exponent yields zero at any decimal scale.
_NUMBER_PATTERN = (
    rf"\A *+[+-]?(?![0.]++[eE]){_MANTISSA_PATTERN}(?:[eE][+-]?0*[0-9]{{1,4}})? *+\z"
)
_ZERO_PATTERN = (
    r"\A *+[+-]?"
    rf"(?:(?:0++\.?+0*+|\.0++)[eE][+-]?[0-9]++|{_MANTISSA_PATTERN}[eE]-0*+[0-9]{{5,}}+)"
    r" *+\z"
)

# Fast path for plain integers, which need no intermediate decimal cast.
_PLAIN_INTEGER_PATTERN = r"\A-?[0-9]{1,9}+(?:\.0*+)?\z"


def remove_commas(text: Column) -> Column:
    """Remove thousands separators from a string."""
    return replace(text, lit(","))


def parse_decimal(text: Column, decimal_type: str) -> Column:
    """Parse text such as ``-5,000`` or ``4.5e5``, rounding half away from zero to the type's scale.

    Commas and surrounding spaces are ignored. Return null on any other character or on overflow.
    """
    cleaned = remove_commas(text)
    return (
        when(cleaned.rlike(_NUMBER_PATTERN), cleaned)
        .when(cleaned.rlike(_ZERO_PATTERN), "0")
        .try_cast(decimal_type)
    )


def parse_integer(text: Column) -> Column:
    """Parse an integer-valued string: ``3.0`` returns 3, while ``3.5`` returns null."""
    rounded = parse_decimal(text, "decimal(10,0)").try_cast("int")
    is_lossless = _extract_significant_digits(text) == _extract_significant_digits(
        rounded.cast("string")
    )
    integer_part = substring_index(text, ".", 1).try_cast("int")
    return when(text.rlike(_PLAIN_INTEGER_PATTERN), integer_part).when(
        is_lossless, rounded
    )


def _extract_significant_digits(number: Column) -> Column:
    return btrim(regexp_replace(number, "[eE].*|[^0-9]", ""), lit("0"))


def float_to_text(number: Column) -> Column:
    """Format a float in plain notation (``89101``, not ``89101.0``); null for NaN or infinity."""
    return regexp_replace(
        number.try_cast("decimal(38,18)").try_cast("string"), r"\.?0+\z", ""
    )
