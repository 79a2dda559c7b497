"""Single-pass approximate aggregations over the listing history, using bounded-size sketches."""

import math
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    get,
    grouping_id,
    inline,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    xxhash64,
)

from lotline.functions.times import month_start
from lotline.operators.columns import all_not_null
from lotline.plans.snapshots import filter_dated_rows
from lotline.schemas import AMOUNT

# Keeping the 2^14 smallest hashes gives distinct counts a standard error of about 0.8%.
_THETA_LG_NOM_ENTRIES = 14
# A KLL sketch of this size has a rank error well under 0.2%.
_KLL_SIZE = 2048

# Grains indexed by Spark's grouping id, whose bits mark the columns that are rolled up.
_GRAINS = ["district_month", "district", "month", "all"]


def property_sketches(history: DataFrame) -> DataFrame:
    """Build one mergeable theta sketch of property ids per district and month.

    Unlike with HyperLogLog, merged estimates depend only on the set of ids, not on row order.
    """
    # Hash the ids first so that empty strings are counted; the sketch would otherwise skip them.
    sketch = theta_sketch_agg(xxhash64("property_id"), _THETA_LG_NOM_ENTRIES)
    month = month_start("snapshot_date").alias("month_start")
    return (
        filter_dated_rows(history)
        .groupBy("district", month)
        .agg(sketch.alias("sketch"))
    )


def estimate_distinct_properties(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct counts by district-month, district, month and overall."""
    estimates = sketches.cube("district", "month_start").agg(
        get(lit(_GRAINS), grouping_id().cast("int")).alias("grain"),
        theta_sketch_estimate(theta_union_agg("sketch", _THETA_LG_NOM_ENTRIES)).alias(
            "properties"
        ),
    )
    return estimates.select("grain", "district", "month_start", "properties")


def estimate_price_quantiles(
    history: DataFrame, percentiles: tuple[int, ...] = (10, 50, 90, 99)
) -> DataFrame:
    """Estimate price percentiles over all snapshots by district and status, without interpolation."""
    cents_sketch = kll_sketch_agg_bigint((col("price") * 100).cast("bigint"), _KLL_SIZE)
    sketches = (
        history.filter(col("price") > 0)
        .groupBy("district", "listing_status")
        .agg(count("*").alias("n_rows"), cents_sketch.alias("sketch"))
    )
    quantiles_cents = {
        f"p{p}": kll_sketch_get_quantile_bigint("sketch", lit(p / 100))
        for p in percentiles
    }
    prices = {
        name: (value * Decimal("0.01")).cast(AMOUNT)
        for name, value in quantiles_cents.items()
    }
    return sketches.withColumns(prices).drop("sketch")


def find_frequent_listings(history: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find heavy hitters: all ids with at least ``min_share`` of the rows, and none below half that.

    The frequent-items sketch is sized so that an id's frequency error is at most ``min_share / 20``.
    """
    k = math.ceil(2 / min_share)
    max_items_tracked = math.ceil(100 / min_share)
    sketch = call_function(
        "approx_top_k", col("property_id"), lit(k), lit(max_items_tracked)
    )
    return (
        history.filter(all_not_null("property_id"))
        .agg(sketch.alias("frequent"), count("*").alias("total_rows"))
        .select(inline("frequent").alias("property_id", "estimated_rows"), "total_rows")
        .filter(col("estimated_rows") >= col("total_rows") * (0.75 * min_share))
    )
