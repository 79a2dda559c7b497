"""Parsing of single-line addresses."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, substring_index, trim, when

from lotline.functions.text import empty_to_null


class AddressParts(NamedTuple):
    street: Column
    city: Column
    state: Column
    zip_code: Column


def split_address(address: Column) -> AddressParts:
    """Split ``street, city, state zip`` into its parts; missing parts are null.

    Parsing is purely positional, so an extra part such as ``Unit 2`` shifts the ones after it.
    """
    address = trim(address)
    state_zip = _split_part(address, ", ", 3)
    return AddressParts(
        street=substring_index(address, ", ", 1),
        city=when(address.contains(", "), _split_part(address, ", ", 2)),
        state=empty_to_null(substring_index(state_zip, " ", 1)),
        zip_code=empty_to_null(_split_part(state_zip, " ", 2)),
    )


def _split_part(text: Column, separator: str, part_number: int) -> Column:
    """Emulate ``split_part`` without compiling a regular expression for every row."""
    padded = concat(text, lit(separator * (part_number - 1)))
    return substring_index(
        substring_index(padded, separator, part_number), separator, -1
    )
