"""Market supply and activity by location. Null locations and statuses form their own groups."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    date_add,
    equal_null,
    isnotnull,
    lag,
    lead,
    least,
    lit,
    posexplode,
    try_divide,
    when,
)

from lotline.functions.times import month_start
from lotline.operators.quantiles import aggregate_with_quantiles, median_of
from lotline.operators.spans import Span, compute_daily_totals
from lotline.plans.snapshots import (
    property_date_window,
    deduplicate_daily_rows,
    has_asking_price,
    has_status,
    last_snapshot_date,
    latest_rows,
)
from lotline.schemas import FOR_SALE, OFF_MARKET, PENDING, SOLD, TOTAL

_AREA_COLUMNS = ("state", "city", "zip_code")
# Each rollup level groups by one more area column than the previous level.
_AREA_LEVELS = ("all", "state", "city", "zip")

_FLOW_STATUSES = {
    "listed": FOR_SALE,
    "went_pending": PENDING,
    "sold": SOLD,
    "withdrawn": OFF_MARKET,
}


def market_activity(latest_facts: DataFrame, properties: DataFrame) -> DataFrame:
    """Summarize listing counts, mean prices and mean days listed by district and current status."""
    living_area = col("living_area")
    days_listed = col("days_listed")
    price_per_sqft = when(living_area > 0, col("price").cast("double") / living_area)
    return (
        latest_facts.join(properties.select("property_id", "district"), "property_id")
        .groupBy("district", "listing_status")
        .agg(
            count("*").alias("listings"),
            try_divide(F.sum("price").cast("double"), count("price")).alias(
                "mean_price"
            ),
            avg(price_per_sqft).alias("mean_price_per_sqft"),
            avg(when(days_listed >= 0, days_listed)).alias("mean_days_listed"),
        )
    )


def market_rollup(history: DataFrame) -> DataFrame:
    """Roll up the count, total and median price of homes for sale by zip, city, state and overall."""
    depth = col("depth")
    exploded_by_level = (
        latest_rows(history)
        .filter(has_asking_price())
        .select(
            *_AREA_COLUMNS,
            "price",
            posexplode(lit(list(_AREA_LEVELS))).alias("depth", "area_level"),
        )
        .withColumns(
            {name: when(depth > i, col(name)) for i, name in enumerate(_AREA_COLUMNS)}
        )
    )
    return aggregate_with_quantiles(
        exploded_by_level,
        ["area_level", *_AREA_COLUMNS],
        [count("*").alias("listings"), F.sum("price").alias("total_price")],
        {"median_price": median_of("price")},
    ).withColumn("median_price", col("median_price").cast("double"))


def daily_inventory(history: DataFrame, validity_days: int = 14) -> DataFrame:
    """Compute daily inventory by district and status, forward-filling days the scraper missed.

    A snapshot is valid until the property's next snapshot, for at most ``validity_days``.
    Forward-filled listings are counted in ``carried``.
    """
    date_col = "snapshot_date"
    validity_span = Span(
        least(date_add(date_col, validity_days), "next_date"),
        {
            "properties": lit(1),
            "priced": isnotnull("price").cast("int"),
            "price": col("price"),
        },
    )
    totals = compute_daily_totals(
        deduplicate_daily_rows(history).withColumn(
            "next_date", lead(date_col).over(property_date_window())
        ),
        ["district", "listing_status"],
        date_col,
        [validity_span, Span(date_add(date_col, 1), {"seen_today": lit(1)})],
        last_snapshot_date(history),
    )
    return totals.select(
        "date_day",
        "district",
        "listing_status",
        "properties",
        (col("properties") - col("seen_today")).alias("carried"),
        when(col("priced") > 0, col("price")).cast(TOTAL).alias("total_price"),
    )


def monthly_market_flows(history: DataFrame) -> DataFrame:
    """Compute status inflows, closing inventory and months of supply per district and month."""
    month = col("month_start")
    flagged_rows = (
        deduplicate_daily_rows(history)
        .filter(has_status(*_FLOW_STATUSES.values()))
        .withColumn("month_start", month_start("snapshot_date"))
        .withColumns(
            {
                "enters": ~equal_null(
                    lag("listing_status").over(property_date_window()), "listing_status"
                ),
                "ends_month": ~month.eqNullSafe(
                    lead(month).over(property_date_window())
                ),
            }
        )
    )
    flows = flagged_rows.groupBy("district", month).agg(
        *(
            count_if(col("enters") & has_status(s)).alias(name)
            for name, s in _FLOW_STATUSES.items()
        ),
        count_if(col("ends_month") & has_status(FOR_SALE)).alias("inventory"),
    )
    return flows.withColumn("months_of_supply", try_divide("inventory", "sold"))
