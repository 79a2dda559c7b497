"""Star schema dimensions: property, location and date."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    dayofmonth,
    element_at,
    explode,
    lit,
    month,
    quarter,
    sequence,
    year,
)

from lotline.functions.keys import surrogate_key
from lotline.functions.text import blank_to_null
from lotline.functions.times import to_date_key
from lotline.operators.ranking import latest_per_key
from lotline.schemas import LOCATION_COLUMNS
from lotline.sources.table import SEGMENT, Table

PROPERTY_ATTRIBUTES = (*LOCATION_COLUMNS, "property_type")
PLACE_COLUMNS = ("country", "state", "city", "zip_code")

_LOAD_RECENCY_ORDER = ("ingested_time", "extracted_at", "snapshot_date", "row_id")

# Hard-coded so the names do not depend on the session's locale or time zone.
_WEEKDAYS = "Monday Tuesday Wednesday Thursday Friday Saturday Sunday".split()
_MONTHS = (
    "January February March April May June July August September October November December"
).split()


def build_property_dimension(history: DataFrame) -> DataFrame:
    """Return each property's location and type from its most recently loaded row.

    Rows are ranked by load time, so a correction backfilled for an old date takes effect.
    """
    return latest_per_key(history, ["property_id"], _LOAD_RECENCY_ORDER).select(
        "property_id",
        col("property_id").alias("source_property_id"),
        *PROPERTY_ATTRIBUTES
    )


def update_latest_loaded_rows(target: Table, history: Table) -> DataFrame:
    """Incrementally update and return the table of each property's most recently loaded row.

    Segments are immutable, so only new ones are ranked against the existing rows. If a row from a
    removed segment still ranks first, its replacement could be anywhere, so all rows are re-ranked.
    """
    columns = (
        "property_id",
        *_LOAD_RECENCY_ORDER,
        *PROPERTY_ATTRIBUTES,
        col(SEGMENT).alias("origin"),
    )
    history_df = history.read_with_segments().select(*columns)
    version = str(history.version())
    is_live_segment = col("origin").isin(history.segments())

    def write_latest_rows(candidates: DataFrame) -> DataFrame:
        order_by = [*_LOAD_RECENCY_ORDER, "is_held"]
        latest = latest_per_key(
            candidates.withColumn("is_held", is_live_segment), ["property_id"], order_by
        )
        target.overwrite(latest.drop("is_held"), change_id=version)
        return target.read()

    if target.recover():
        is_new_segment = col("origin").isin(
            history.segments(int(target.last_change_id()))
        )
        updated = write_latest_rows(
            target.read().union(history_df.filter(is_new_segment))
        )
        if updated.filter(~is_live_segment).isEmpty():
            return updated
    return write_latest_rows(history_df)


def build_date_spine(history: DataFrame) -> DataFrame:
    """Generate one ``date_day`` per day from the first snapshot to the last, filling any gaps."""
    date_range = history.agg(
        sequence(F.min("snapshot_date"), F.max("snapshot_date")).alias("days")
    )
    return date_range.select(explode("days").alias("date_day"))


def date_attribute_columns(date_col: str) -> dict[str, Column]:
    """Return the date dimension's attribute expressions for ``date_col``."""
    return {
        "year": year(date_col),
        "month": month(date_col),
        "day": dayofmonth(date_col),
    }


def build_date_dimension(history: DataFrame) -> DataFrame:
    """Build the date dimension covering the snapshot date range."""
    return build_date_spine(history).withColumns(date_attribute_columns("date_day"))


def build_extended_date_dimension(
    history: DataFrame, fiscal_start_month: int = 7
) -> DataFrame:
    """Build the date dimension for the snapshot range using ``add_extended_date_attributes``."""
    return add_extended_date_attributes(build_date_spine(history), fiscal_start_month)


def add_extended_date_attributes(
    dates: DataFrame, fiscal_start_month: int = 7
) -> DataFrame:
    """Add calendar and fiscal attributes to each ``date_day``, naming fiscal years by end year."""
    if not 1 <= fiscal_start_month <= 12:
        raise ValueError("the fiscal year must start in a month from 1 to 12")
    date_col = "date_day"
    weekday = F.weekday(date_col) + 1
    fiscal_date = add_months(date_col, (13 - fiscal_start_month) % 12)
    return dates.select(
        to_date_key(date_col).alias("date_id"),
        date_col,
        weekday.alias("day_of_week"),
        element_at(lit(_WEEKDAYS), weekday).alias("day_of_week_name"),
        dayofmonth(date_col).alias("day_of_month"),
        month(date_col).alias("cal_month"),
        element_at(lit(_MONTHS), month(date_col)).alias("cal_month_name"),
        quarter(date_col).alias("cal_quarter"),
        year(date_col).alias("cal_year"),
        (weekday >= 6).alias("is_weekend"),
        year(fiscal_date).alias("fiscal_year"),
        quarter(fiscal_date).alias("fiscal_quarter"),
    )


def location_id() -> Column:
    """Return the surrogate key of ``PLACE_COLUMNS``, which facts compute without a lookup."""
    return surrogate_key(*map(blank_to_null, PLACE_COLUMNS)).alias("location_id")


def build_location_dimension(snapshots: DataFrame) -> DataFrame:
    """Return each distinct trimmed country, state, city and zip code with its surrogate key."""
    locations = snapshots.select(
        *(blank_to_null(name).alias(name) for name in PLACE_COLUMNS)
    ).distinct()
    return locations.select(location_id(), *PLACE_COLUMNS)
