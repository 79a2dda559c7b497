"""Exact quantiles for arbitrarily large groups.

Spark's ``median`` and ``percentile`` buffer all distinct values of a group in the memory of one
task. This module builds a histogram with narrow logarithmic buckets instead. A group's bucket
counts identify the buckets that contain the target ranks, and only those buckets are sorted.
"""

from collections.abc import Mapping, Sequence
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    exists,
    floor,
    lit,
    log1p,
    posexplode,
    signum,
    struct,
    when,
)

# Each bucket has a relative width of about 0.05%, for magnitudes down to 1e-9.
_BUCKETS_PER_LOG_UNIT = 2048
_MIN_RESOLVED_MAGNITUDE = 1e-9


class Quantile(NamedTuple):
    """The interpolated value at index ``fraction * (n - 1)`` of a column's n sorted values."""

    column: str
    fraction: float


def median_of(column: str) -> Quantile:
    """Return the median ``Quantile``: the middle value, or the mean of the middle two."""
    return Quantile(column, 0.5)


def aggregate_with_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    aggregates: Sequence[Column],
    quantiles: Mapping[str, Quantile],
) -> DataFrame:
    """Compute ``df.groupBy(*keys).agg(*aggregates)`` with an extra column per named quantile.

    Null values are ignored. If all quantile columns are decimals, the interpolation is exact too.
    """
    keyed = df.withColumn("_group", struct(*keys))
    aggregated = keyed.groupBy("_group").agg(*aggregates)
    joined = aggregated.join(_compute_quantiles(keyed, quantiles), "_group", "left")
    return joined.select("_group.*", *aggregated.columns[1:], *quantiles)


def _compute_quantiles(
    keyed: DataFrame, quantiles: Mapping[str, Quantile]
) -> DataFrame:
    columns = sorted({quantile.column for quantile in quantiles.values()})
    fractions = sorted({quantile.fraction for quantile in quantiles.values()})
    series_keys = ["_group", "_column"]
    bucket_keys = ["_group", "_column", "_bucket"]

    value_counts = (
        keyed.select("_group", posexplode(array(*columns)).alias("_column", "_value"))
        .filter(col("_value").isNotNull())
        .groupBy(*series_keys, "_value")
        .agg(count("*").alias("_count"))
        .withColumn("_bucket", _log_bucket(col("_value")))
        .repartition(*bucket_keys)
    )

    series_window = Window.partitionBy(*series_keys)
    size, offset = col("_size"), col("_offset")
    target_buckets = (
        value_counts.groupBy(*bucket_keys)
        .agg(F.sum("_count").alias("_size"))
        .withColumn(
            "_offset", F.sum(size).over(series_window.orderBy("_bucket")) - size
        )
        .withColumn("_total", F.sum(size).over(series_window))
        .filter(
            exists(
                array(*map(_quantile_position, fractions)),
                lambda position: (position > offset - 1) & (position < offset + size),
            )
        )
    )

    running_count = F.sum("_count").over(
        Window.partitionBy(*bucket_keys).orderBy("_value")
    )
    ranked = value_counts.join(target_buckets, bucket_keys).withColumn(
        "_last_rank", offset + running_count - 1
    )
    return ranked.groupBy("_group").agg(
        *(
            _interpolate(columns.index(column), fraction).alias(name)
            for name, (column, fraction) in quantiles.items()
        )
    )


def _log_bucket(value: Column) -> Column:
    magnitude = log1p(F.abs(value) / _MIN_RESOLVED_MAGNITUDE)
    # Non-nullable, so the join does not infer an IsNotNull filter that would prevent shuffle reuse.
    return coalesce(floor(signum(value) * magnitude * _BUCKETS_PER_LOG_UNIT), lit(0))


def _quantile_position(fraction: float) -> Column:
    return (col("_total") - 1) * lit(Decimal(str(fraction)))


def _interpolate(column_index: int, fraction: float) -> Column:
    def value_at_rank(rank: Column) -> Column:
        is_at_or_above_rank = (col("_column") == column_index) & (
            col("_last_rank") >= rank
        )
        return F.min(when(is_at_or_above_rank, col("_value")))

    position = _quantile_position(fraction)
    lower = value_at_rank(floor(position))
    upper = value_at_rank(ceil(position))
    weight = F.max(when(col("_column") == column_index, position % 1))
    return lower + (upper - lower) * weight
