"""Daily totals of amounts that are each active over a date range."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_sub,
    explode,
    inline,
    lead,
    least,
    lit,
    sequence,
    struct,
)


class Span(NamedTuple):
    """Named amounts that are active from a row's date (inclusive) to ``end`` (exclusive)."""

    end: Column
    amounts: Mapping[str, Column]


def compute_daily_totals(
    df: DataFrame,
    keys: Sequence[str],
    date_col: str,
    spans: Sequence[Span],
    last_day: Column,
) -> DataFrame:
    """Sum the active amounts per key and ``date_day``, up to and including ``last_day``.

    The first amount of the first span must be a count; days on which it is zero are omitted.

    Instead of being exploded to every day it covers, each row emits a positive delta on its own
    date and a negative delta where the span ends. Deltas are summed before the shuffle, so a key's
    running total scans at most one row per calendar day, regardless of its input row count.
    """
    amount_names = [name for span in spans for name in span.amounts]

    def build_delta(effective_date: Column, amounts: Mapping[str, Column]) -> Column:
        fields = (amounts.get(name, lit(None)).alias(name) for name in amount_names)
        return struct(effective_date.alias("_day"), *fields)

    start_delta = build_delta(
        col(date_col), {n: amount for s in spans for n, amount in s.amounts.items()}
    )
    end_deltas = [
        build_delta(s.end, {n: -amount for n, amount in s.amounts.items()})
        for s in spans
    ]
    net_deltas = (
        df.select(*keys, inline(array(start_delta, *end_deltas)))
        .groupBy(*keys, "_day")
        .agg(*(F.sum(name).alias(name) for name in amount_names))
    )

    ordered_window = Window.partitionBy(*keys).orderBy("_day")
    running_totals = net_deltas.select(
        *keys,
        "_day",
        date_sub(lead("_day").over(ordered_window), 1).alias("_until"),
        *(F.sum(name).over(ordered_window).alias(name) for name in amount_names),
    ).withColumn("_until", least("_until", last_day))
    active_ranges = running_totals.filter(
        (col(amount_names[0]) > 0) & (col("_day") <= col("_until"))
    )
    return active_ranges.select(
        *keys, explode(sequence("_day", "_until")).alias("date_day"), *amount_names
    )
