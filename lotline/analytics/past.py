"""Point-in-time queries, snapshot diffs and change tracking over the listing history."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_distinct,
    col,
    date_add,
    equal_null,
    explode,
    expr,
    greatest,
    inline,
    isnull,
    lag,
    last_day,
    lead,
    least,
    lit,
    sequence,
    struct,
    when,
)

from lotline.functions.times import month_start, utc_date
from lotline.operators.ranking import latest_per_key
from lotline.plans.facts import build_snapshot_facts
from lotline.plans.snapshots import (
    RECENCY_ORDER,
    property_date_window,
    deduplicate_daily_rows,
    filter_dated_rows,
    last_snapshot_date,
    latest_rows,
)
from lotline.schemas import FACT_COLUMNS, PROPERTY_DAY

SNAPSHOT_VALIDITY_DAYS = 14

TRACKED_ATTRIBUTES = (
    "price",
    "listing_status",
    "bedrooms",
    "bathrooms",
    "living_area",
    "property_type",
    "street_address",
    "city",
    "state",
    "zip_code",
    "district",
)


def point_in_time(history: DataFrame, as_of_date: date) -> DataFrame:
    """Return each property's latest fact on or before ``as_of_date``, ignoring ingestion time."""
    latest = latest_rows(history.filter(col("snapshot_date") <= as_of_date))
    return build_snapshot_facts(latest).select(*FACT_COLUMNS)


def get_valid_snapshot_range(
    as_of_date: date, validity_days: int = SNAPSHOT_VALIDITY_DAYS
) -> tuple[date, date]:
    """Return the inclusive date range of snapshots that are still valid on ``as_of_date``."""
    return as_of_date - timedelta(days=validity_days - 1), as_of_date


def snapshot_diff(
    history: DataFrame,
    old_date: date,
    new_date: date,
    validity_days: int = SNAPSHOT_VALIDITY_DAYS,
) -> DataFrame:
    """Return the properties added, removed, or changed in price or status between two dates.

    A property is present on a date if it has a snapshot in the ``validity_days`` ending on that date.
    """

    def get_state_as_of(as_of_date: date, side: str) -> DataFrame:
        in_valid_range = col("snapshot_date").between(
            *get_valid_snapshot_range(as_of_date, validity_days)
        )
        state = struct("price", col("listing_status").alias("status"))
        return latest_rows(history.filter(in_valid_range)).select(
            "property_id", state.alias(side)
        )

    change_kind = (
        when(isnull("old"), "added").when(isnull("new"), "removed").otherwise("changed")
    )
    value_columns = (
        col(f"{side}.{name}").alias(f"{side}_{name}")
        for name in ("price", "status")
        for side in ("old", "new")
    )
    return (
        get_state_as_of(old_date, "old")
        .join(get_state_as_of(new_date, "new"), "property_id", "full")
        .filter(~equal_null("old", "new"))
        .select("property_id", change_kind.alias("change_kind"), *value_columns)
    )


def attribute_changes(
    history: DataFrame, attributes: tuple[str, ...] = TRACKED_ATTRIBUTES
) -> DataFrame:
    """Return one row per attribute change between daily snapshots, with both values as strings."""
    state = struct(*attributes)
    comparisons = (
        struct(
            lit(name).alias("attribute"),
            col(f"previous.{name}").cast("string").alias("old_value"),
            col(name).cast("string").alias("new_value"),
        )
        for name in attributes
    )
    return (
        deduplicate_daily_rows(history)
        .withColumn("previous", lag(state).over(property_date_window()))
        .withColumn("previous_date", lag("snapshot_date").over(property_date_window()))
        .filter(col("previous") != state)
        .select(*PROPERTY_DAY, "previous_date", inline(array(*comparisons)))
        .filter(~equal_null("old_value", "new_value"))
        .select(*PROPERTY_DAY, "attribute", "previous_date", "old_value", "new_value")
    )


def find_month_end_restatements(history: DataFrame) -> DataFrame:
    """Find month-end report rows that were restated by late-arriving data.

    A row applies to the ``final`` view from its snapshot month, and to the ``known`` view from the
    later of its snapshot and ingestion months. Both views are running maxima over a property's
    months, so the history is scanned once rather than once per report.
    """
    snapshot_month = month_start("snapshot_date")
    known_month = greatest(snapshot_month, month_start(utc_date("ingested_time")))
    with_months = filter_dated_rows(history).withColumns(
        {"dated_in": snapshot_month, "known_in": known_month}
    )
    candidates = latest_per_key(
        with_months, ["property_id", "dated_in", "known_in"], RECENCY_ORDER
    )

    row = struct(*RECENCY_ORDER, "price", "listing_status", "known_in")
    month_window = Window.partitionBy("property_id").orderBy("month")

    def running_latest_row(effective_month_col: str) -> Column:
        return F.max(when(col(effective_month_col) == col("month"), row)).over(
            month_window
        )

    first_open_month = month_start(date_add(last_snapshot_date(history), 1))
    restated = (
        candidates.withColumn(
            "month", explode(array_distinct(array("dated_in", "known_in")))
        )
        .select(
            "property_id",
            "month",
            lead("month").over(month_window).alias("next_month"),
            running_latest_row("dated_in").alias("final"),
            running_latest_row("known_in").alias("known"),
        )
        .withColumn("last_month", add_months(least("next_month", first_open_month), -1))
        .filter("final.known_in > month AND month <= last_month")
    )
    months = sequence("month", "last_month", expr("INTERVAL 1 MONTH"))
    output_fields = {
        "date": "snapshot_date",
        "price": "price",
        "status": "listing_status",
    }
    return restated.withColumn("report_month", explode(months)).select(
        last_day("report_month").alias("report_date"),
        "property_id",
        *(
            col(f"{view}.{source}").alias(f"{view}_{name}")
            for view in ("known", "final")
            for name, source in output_fields.items()
        ),
    )
