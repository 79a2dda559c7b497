"""Daily and latest-row deduplication of the history, used by versions, reports and models.

A promoted listing can be scraped any number of times a day. Both deduplications reduce such rows
before the first shuffle, after which a property has at most one row per calendar day.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from lotline.operators.columns import all_not_null
from lotline.operators.ranking import latest_per_key
from lotline.schemas import FOR_SALE, PROPERTY_DAY

LOAD_ORDER = ("ingested_time", "row_id")
RECENCY_ORDER = ("snapshot_date", *LOAD_ORDER)


def filter_dated_rows(history_df: DataFrame) -> DataFrame:
    """Keep rows with a non-null property id and snapshot date."""
    return history_df.filter(all_not_null(*PROPERTY_DAY))


def deduplicate_daily_rows(history_df: DataFrame) -> DataFrame:
    """Keep the most recently loaded row for each property and day."""
    return latest_per_key(filter_dated_rows(history_df), PROPERTY_DAY, LOAD_ORDER)


def latest_rows(history_df: DataFrame) -> DataFrame:
    """Return the latest daily row for each property."""
    return latest_per_key(filter_dated_rows(history_df), ["property_id"], RECENCY_ORDER)


def last_snapshot_date(history_df: DataFrame) -> Column:
    """Return the maximum snapshot date in the history as a scalar subquery."""
    return history_df.agg(F.max("snapshot_date")).scalar()


def property_date_window() -> WindowSpec:
    """Return a window partitioned by property and ordered by snapshot date."""
    return Window.partitionBy("property_id").orderBy("snapshot_date")


def has_status(*statuses: str) -> Column:
    """Check whether a row's listing status exactly matches one of ``statuses``."""
    return col("listing_status").isin(*statuses)


def has_asking_price() -> Column:
    """Check whether a listing is for sale at a positive price."""
    return has_status(FOR_SALE) & (col("price") > 0)
