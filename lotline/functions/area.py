"""Land area unit conversion."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import when

from lotline.schemas import LOT_AREA

SQUARE_FEET = "sqft"
SQUARE_FEET_PER_ACRE = 43560


class Area(NamedTuple):
    value: Column
    unit: Column


def acres_to_square_feet(value: Column, unit: Column) -> Area:
    """Convert the value to square feet if its unit contains ``acre`` (case-insensitive).

    A null unit defaults to square feet. Other units pass through unchanged.
    """
    is_acres = unit.rlike("(?i)acre")
    square_feet = F.round(value * SQUARE_FEET_PER_ACRE, 2).try_cast(LOT_AREA)
    return Area(
        value=when(is_acres, square_feet).otherwise(value),
        unit=when(~is_acres, unit).otherwise(SQUARE_FEET),
    )
