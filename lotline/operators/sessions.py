"""Sessionisation of events by inactivity gap.

A session is a row with a key, ``first_seen``, ``last_seen`` and ``n_rows``. Sessions are mergeable,
so stored sessions can be extended with new or late-arriving events without rereading old events.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, unix_micros

from lotline.functions.times import floor_divide


def build_partial_sessions(
    events: DataFrame, key: str, time_col: str, gap: timedelta
) -> DataFrame:
    """Aggregate events into one partial session per key and time bucket of length ``gap``.

    Events in the same bucket always belong to the same session. Map-side aggregation combines them
    before the shuffle, reducing even a hot key to a few partial sessions.
    """
    time_bucket = floor_divide(unix_micros(time_col), _to_micros(gap))
    return (
        events.groupBy(key, time_bucket.alias("_stretch"))
        .agg(
            F.min(time_col).alias("first_seen"),
            F.max(time_col).alias("last_seen"),
            count("*").alias("n_rows"),
        )
        .drop("_stretch")
    )


def merge_sessions(sessions: DataFrame, key: str, gap: timedelta) -> DataFrame:
    """Merge each key's full or partial sessions that overlap or are at most ``gap`` apart."""
    ordered_window = Window.partitionBy(key).orderBy("first_seen", "last_seen")
    max_previous_end = F.max("last_seen").over(
        ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    exceeds_gap = unix_micros("first_seen") - unix_micros(
        max_previous_end
    ) > _to_micros(gap)
    return (
        sessions.withColumn("_after_gap", exceeds_gap)
        .withColumn("_session", count_if("_after_gap").over(ordered_window))
        .groupBy(key, "_session")
        .agg(
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            F.sum("n_rows").alias("n_rows"),
        )
        .drop("_session")
    )


def _to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)
