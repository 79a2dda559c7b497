"""A repeat-sales price index, based on Bailey, Muth and Nourse (1963).

Each sale is compared only with the same home's previous sale, so the index is unaffected by the mix
of homes sold. Spark aggregates sale pairs to a count and a sum per pair of quarters. These are
sufficient for the least-squares fit, and their size depends only on the number of quarters.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    equal_null,
    greatest,
    lag,
    least,
    log,
    trunc,
)

from lotline.plans.snapshots import (
    property_date_window,
    deduplicate_daily_rows,
    has_status,
)
from lotline.schemas import SOLD
from lotline.session import create_small_df

# Price changes beyond this factor are excluded as rebuilds or data entry errors.
_MAX_PRICE_FACTOR = 2

_INDEX_SCHEMA = "quarter_start date, pairs bigint, price_index double"


def repeat_sales(history: DataFrame) -> DataFrame:
    """Return both quarters and the log price ratio for each pair of consecutive sales of a home.

    A sale is the first row in a run of sold rows. Only a home's first sale per quarter counts.
    """
    price = col("price")
    prev_price = col("earlier_price")
    is_comparable = (
        greatest(price, prev_price) <= least(price, prev_price) * _MAX_PRICE_FACTOR
    )
    return (
        deduplicate_daily_rows(history)
        .withColumn(
            "was_sold",
            lag("listing_status").over(property_date_window()).eqNullSafe(SOLD),
        )
        .filter(has_status(SOLD) & ~col("was_sold") & (price > 0))
        .withColumn("later", trunc("snapshot_date", "quarter"))
        .withColumn("earlier", lag("later").over(property_date_window()))
        .filter(~equal_null("earlier", "later"))
        .withColumn("earlier_price", lag(price).over(property_date_window()))
        .filter(prev_price.isNotNull() & is_comparable)
        .select(
            "earlier",
            "later",
            log(price.cast("double") / prev_price).alias("log_ratio"),
        )
    )


def compute_repeat_sales_index(history: DataFrame) -> DataFrame:
    """Compute the sale pair count and price index per quarter, with the earliest as base 100.

    The index is null for quarters not connected to the base quarter by a chain of sale pairs.
    """
    by_quarters = repeat_sales(history).groupBy("earlier", "later")
    pair_stats = by_quarters.agg(count("*"), F.sum("log_ratio")).collect()
    quarters = sorted(
        {row.earlier for row in pair_stats} | {row.later for row in pair_stats}
    )
    quarter_to_idx = {quarter: i for i, quarter in enumerate(quarters)}

    pair_counts = np.zeros((len(quarters), len(quarters)), dtype=np.int64)
    log_ratio_sums = np.zeros(pair_counts.shape)
    for earlier, later, n_pairs, log_ratio_sum in pair_stats:
        pair_counts[quarter_to_idx[earlier], quarter_to_idx[later]] = n_pairs
        log_ratio_sums[quarter_to_idx[earlier], quarter_to_idx[later]] = log_ratio_sum
    pair_counts = pair_counts + pair_counts.T

    log_levels = _levels(
        pair_counts, log_ratio_sums.sum(axis=0) - log_ratio_sums.sum(axis=1)
    )
    index_values = [
        None if np.isnan(level) else 100 * float(np.exp(level)) for level in log_levels
    ]
    rows = zip(quarters, pair_counts.sum(axis=0).tolist(), index_values, strict=True)
    return create_small_df(history.sparkSession, rows, _INDEX_SCHEMA)


def _levels(pair_counts: np.ndarray, net_log_growth: np.ndarray) -> np.ndarray:
    """Solve the normal equations for the log index levels, with the base quarter fixed at 0.

    Quarters not connected to the base quarter get NaN.
    """
    is_base = np.arange(len(net_log_growth)) == 0
    connected = np.zeros_like(is_base)
    reached = is_base
    while (reached != connected).any():
        connected = reached
        reached = reached | (pair_counts @ reached > 0)

    free_mask = connected & ~is_base
    normal_matrix = np.diag(pair_counts.sum(axis=0)) - pair_counts
    log_levels = np.where(connected, 0.0, np.nan)
    log_levels[free_mask] = np.linalg.solve(
        normal_matrix[np.ix_(free_mask, free_mask)], net_log_growth[free_mask]
    )
    return log_levels
