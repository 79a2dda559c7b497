"""Asking price, sale price and rent statistics and trends. Null districts form their own group."""

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    desc,
    lag,
    last,
    lead,
    least,
    lit,
    max_by,
    min_by,
    try_divide,
    when,
)

from lotline.functions.times import month_start
from lotline.operators.joins import lookup_join
from lotline.operators.quantiles import Quantile, aggregate_with_quantiles, median_of
from lotline.operators.ranking import first_per_key, top_per_key
from lotline.operators.spans import Span, compute_daily_totals
from lotline.plans.snapshots import (
    property_date_window,
    deduplicate_daily_rows,
    has_asking_price,
    has_status,
    last_snapshot_date,
    latest_rows,
)
from lotline.schemas import AMOUNT, FOR_SALE, PROPERTY_DAY, SOLD

DISTRICT_MONTH_KEYS = ("district", "month_start")


def price_trend(history: DataFrame, properties: DataFrame) -> DataFrame:
    """Compute monthly mean and median asking price by district, and the month-over-month median ratio.

    Districts come from the property dimension, so a correction applies to a property's full history.
    """
    asking_prices = (
        deduplicate_daily_rows(history)
        .filter(has_asking_price())
        .select(
            "property_id", month_start("snapshot_date").alias("month_start"), "price"
        )
        .join(properties.select("property_id", "district"), "property_id")
    )
    monthly_stats = aggregate_with_quantiles(
        asking_prices,
        DISTRICT_MONTH_KEYS,
        [
            count("*").alias("snapshots"),
            count_distinct("property_id").alias("properties"),
            (F.sum("price").cast("double") / count("*")).alias("mean_price"),
        ],
        {"median_price": median_of("price")},
    ).withColumn("median_price", col("median_price").cast("double"))

    month_window = Window.partitionBy("district").orderBy("month_start")
    is_consecutive = lag("month_start").over(month_window) == add_months(
        "month_start", -1
    )
    previous_median = when(is_consecutive, lag("median_price").over(month_window))
    return monthly_stats.withColumn(
        "median_ratio", col("median_price") / previous_median
    )


def rolling_price_trend(history: DataFrame, window_days: int = 28) -> DataFrame:
    """Compute each district's daily asking price per square foot over a trailing window.

    To keep the distinct property count exact, a snapshot contributes to it only until the
    property's next snapshot in the same district.
    """
    valid_rows = deduplicate_daily_rows(history).filter(
        has_asking_price() & (col("living_area") > 0)
    )
    property_district_window = Window.partitionBy("property_id", "district").orderBy(
        "snapshot_date"
    )
    expiry_date = date_add("snapshot_date", window_days)
    measures = {
        "snapshots": lit(1),
        "price": col("price"),
        "living_area": col("living_area"),
    }
    totals = compute_daily_totals(
        valid_rows.withColumn(
            "next_date", lead("snapshot_date").over(property_district_window)
        ),
        ["district"],
        "snapshot_date",
        [
            Span(expiry_date, measures),
            Span(least(expiry_date, "next_date"), {"properties": lit(1)}),
        ],
        last_snapshot_date(history),
    )
    price_per_sqft = col("price").cast("double") / col("living_area")
    return totals.select(
        "district",
        "date_day",
        "snapshots",
        "properties",
        price_per_sqft.alias("price_per_sqft"),
    )


def price_history_summary(history: DataFrame) -> DataFrame:
    """Summarize each property's asking prices: first, last, min, max, cuts and increases."""
    drop_amount = col("drop_amount")
    return (
        _compute_price_changes(history)
        .groupBy("property_id")
        .agg(
            F.min("snapshot_date").alias("first_date"),
            F.max("snapshot_date").alias("last_date"),
            min_by("price", "snapshot_date").alias("first_price"),
            max_by("price", "snapshot_date").alias("last_price"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
            count_if(drop_amount > 0).alias("cuts"),
            count_if(drop_amount < 0).alias("raises"),
            F.max(when(drop_amount > 0, drop_amount)).alias("largest_cut"),
            F.min(when(drop_amount > 0, col("snapshot_date"))).alias("first_cut_date"),
        )
    )


def top_price_drops(history: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` largest asking price drops per district and month."""
    price_drops = (
        _compute_price_changes(history)
        .filter(col("drop_amount") > 0)
        .withColumns(
            {"month_start": month_start("snapshot_date"), "new_price": col("price")}
        )
    )
    sort_order = [desc("drop_amount"), "snapshot_date", "property_id"]
    return top_per_key(
        price_drops, DISTRICT_MONTH_KEYS, sort_order, top_n, "drop_rank"
    ).select(
        *DISTRICT_MONTH_KEYS,
        "drop_rank",
        *PROPERTY_DAY,
        "old_price",
        "new_price",
        "drop_amount",
    )


def estimate_accuracy(history: DataFrame) -> DataFrame:
    """Compare each property's first sale price with its last prior value estimate, by district."""
    price = col("price")
    estimate = col("estimate")
    valid_estimate = when(col("value_estimate") > 0, col("value_estimate"))
    preceding_window = property_date_window().rowsBetween(Window.unboundedPreceding, -1)
    sold = (
        deduplicate_daily_rows(history)
        .withColumn(
            "estimate", last(valid_estimate, ignorenulls=True).over(preceding_window)
        )
        .filter(has_status(SOLD) & (price > 0))
    )
    abs_error = F.abs(estimate - price)
    sales = (
        first_per_key(sold, ["property_id"], ["snapshot_date"])
        .filter(estimate.isNotNull())
        .withColumn("error", abs_error.cast("double") / price)
        .withColumn("ratio", estimate.cast("double") / price)
    )
    accuracy = aggregate_with_quantiles(
        sales,
        ["district"],
        [
            count("*").alias("sales"),
            count_if(abs_error <= price * Decimal("0.05")).alias("within_5_percent"),
            count_if(abs_error <= price * Decimal("0.10")).alias("within_10_percent"),
        ],
        {"median_error": median_of("error"), "median_ratio": median_of("ratio")},
    )
    return accuracy.select(
        "district",
        "sales",
        "median_error",
        "median_ratio",
        "within_5_percent",
        "within_10_percent",
    )


def sale_to_list_ratio(history: DataFrame) -> DataFrame:
    """Compute the ratio of sale price to last asking price per district and month.

    A sale is included only if the property's previous priced for-sale or sold row was for sale.
    """
    price = col("price")
    asking_price = col("asked")
    sales = (
        deduplicate_daily_rows(history)
        .filter(has_status(FOR_SALE, SOLD) & (price > 0))
        .withColumn(
            "asked", lag(when(has_status(FOR_SALE), price)).over(property_date_window())
        )
        .filter(has_status(SOLD) & asking_price.isNotNull())
        .withColumn("month_start", month_start("snapshot_date"))
        .withColumn("ratio", price.cast("double") / asking_price)
    )
    return aggregate_with_quantiles(
        sales,
        DISTRICT_MONTH_KEYS,
        [
            count("*").alias("sales"),
            count_if(price > asking_price).alias("above_asking"),
            count_if(price < asking_price).alias("below_asking"),
        ],
        {"median_ratio": median_of("ratio")},
    )


def rent_yield(history: DataFrame) -> DataFrame:
    """Compute median price, rent and gross rental yield of homes for sale by district and type."""
    rent = col("rent_estimate")
    for_sale = latest_rows(history).filter(has_asking_price() & (rent > 0))
    return aggregate_with_quantiles(
        for_sale.withColumn("gross_yield", (rent * 12).cast("double") / col("price")),
        ["district", "property_type"],
        [count("*").alias("properties")],
        {
            "median_price": median_of("price"),
            "median_rent": median_of("rent_estimate"),
            "median_yield": median_of("gross_yield"),
        },
    )


def price_outliers(
    history: DataFrame, iqr_multiplier: int = 3, min_group_rows: int = 10
) -> DataFrame:
    """Find snapshots whose price per square foot is an outlier for their district and month.

    Outliers are more than ``iqr_multiplier`` interquartile ranges below Q1 or above Q3. Groups
    smaller than ``min_group_rows`` are skipped because their quartiles are unreliable.
    """
    month = month_start("snapshot_date")
    price_per_sqft = F.round(try_divide("price", "living_area"), 2).cast(
        "decimal(20,2)"
    )
    valid_rows = (
        deduplicate_daily_rows(history)
        .filter(has_asking_price() & (col("living_area") > 0))
        .withColumns({"month_start": month, "price_per_sqft": price_per_sqft})
    )
    quartiles = aggregate_with_quantiles(
        valid_rows,
        DISTRICT_MONTH_KEYS,
        [count("*").alias("group_rows")],
        {
            "q1": Quantile("price_per_sqft", 0.25),
            "q3": Quantile("price_per_sqft", 0.75),
        },
    ).filter(col("group_rows") >= min_group_rows)

    value = col("price_per_sqft")
    q1 = col("q1")
    q3 = col("q3")
    margin = (q3 - q1) * iqr_multiplier
    side = when(value < q1 - margin, "low").when(value > q3 + margin, "high")
    return (
        lookup_join(
            valid_rows,
            quartiles,
            DISTRICT_MONTH_KEYS,
            "inner",
            spread_by=PROPERTY_DAY,
            nulls_match=True,
            keys_like=history.withColumn("month_start", month),
        )
        .filter(side.isNotNull())
        .select(
            *PROPERTY_DAY,
            "district",
            value,
            q1.cast("double"),
            q3.cast("double"),
            side.alias("side"),
        )
    )


def _compute_price_changes(history: DataFrame) -> DataFrame:
    """Return daily asking price rows with the previous price and the drop amount."""
    return (
        deduplicate_daily_rows(history)
        .filter(has_asking_price())
        .withColumn("old_price", lag("price").over(property_date_window()))
        .withColumn("drop_amount", (col("old_price") - col("price")).cast(AMOUNT))
    )
