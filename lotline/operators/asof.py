"""As-of join: match each event to the latest observation at or before it."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    last,
    lit,
    max_by,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from lotline.functions.times import MICROS_PER_SECOND, floor_divide
from lotline.operators.columns import all_not_null
from lotline.operators.ranking import latest_per_key

_TIME_BUCKET_MICROS = 60 * MICROS_PER_SECOND


def asof_join(
    events: DataFrame,
    observations: DataFrame,
    key: str,
    time_col: str,
    *,
    tolerance: timedelta,
    tie_break: Sequence[str],
    output: str,
) -> DataFrame:
    """Add the latest observation for each event's key as the struct column ``output``.

    The observation must be at or before the event time and at most ``tolerance`` earlier; otherwise
    ``output`` is null. Among observations with equal timestamps, the greatest ``tie_break`` is used.

    No event is paired with more than one observation, and no key's full history is sorted in a
    single task. Each key's timeline is split into one-minute buckets. One window finds matches
    within a bucket, and a second, over one row per bucket, forward-fills the last observation into
    later buckets.
    """
    bucket = floor_divide(unix_micros(time_col), _TIME_BUCKET_MICROS).alias("_slot")
    min_micros, max_micros = events.agg(
        unix_micros(F.min(time_col)), unix_micros(F.max(time_col))
    ).first()
    tolerance_micros = tolerance // timedelta(microseconds=1)
    start = timestamp_micros(lit(min_micros) - tolerance_micros)
    end = timestamp_micros(lit(max_micros))
    candidates = observations.filter(
        all_not_null(key) & col(time_col).between(start, end)
    )
    deduplicated = latest_per_key(candidates, [key, time_col], tie_break)
    observation_rows = deduplicated.select(
        key, time_col, bucket, struct(*observations.columns).alias("_seen")
    )
    event_rows = events.select(
        key, time_col, bucket, struct(*events.columns).alias("_event")
    )
    timeline = observation_rows.unionByName(event_rows, allowMissingColumns=True)

    key_window = Window.partitionBy(key).orderBy("_slot")
    prior_buckets_window = key_window.rowsBetween(Window.unboundedPreceding, -1)
    forward_filled = (
        timeline.groupBy(key, "_slot")
        .agg(
            max_by("_seen", col("_seen")[time_col]).alias("_last"),
            count("_event").alias("_events"),
        )
        .withColumn(
            "_earlier", last("_last", ignorenulls=True).over(prior_buckets_window)
        )
        .filter(col("_events") > 0)
        .select(key, "_slot", "_earlier")
    )

    within_bucket_window = (
        Window.partitionBy(key, "_slot")
        .orderBy(time_col, col("_seen").isNull())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    matched = (
        timeline.withColumn(
            "_near", last("_seen", ignorenulls=True).over(within_bucket_window)
        )
        .filter(col("_event").isNotNull())
        .join(forward_filled, [key, "_slot"], "left")
    )
    match = coalesce("_near", "_earlier")
    within_tolerance = (
        unix_micros(time_col) - unix_micros(match[time_col]) <= tolerance_micros
    )
    return matched.select("_event.*", when(within_tolerance, match).alias(output))
