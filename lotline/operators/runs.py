"""Detection of runs of unchanged values in ordered sequences (gaps and islands)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lag, lead, row_number, struct


def find_runs(
    df: DataFrame, key: str, date_col: str, value_cols: Sequence[str]
) -> DataFrame:
    """Collapse each key's consecutive rows with equal ``value_cols`` into one row per run.

    The input must have one row per key and day, so the date range bounds each window's size.
    Comparisons are null-safe, and missing days do not end a run. Besides the key and value columns,
    the result has ``run_no`` (1-based), ``first_day``, ``last_day``, ``n_rows`` and
    ``next_first_day``, which is null for the last run. All windows share one shuffle and one sort.
    """
    ordered_window = Window.partitionBy(key).orderBy(date_col)
    unbounded_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    state = struct(*value_cols)
    run_starts = df.select(
        key,
        date_col,
        *value_cols,
        lag(state).over(ordered_window).eqNullSafe(state).alias("_continues"),
        lag(date_col).over(ordered_window).alias("_previous_day"),
        row_number().over(ordered_window).alias("_row"),
        F.max(date_col).over(unbounded_window).alias("_final_day"),
        count("*").over(unbounded_window).alias("_rows"),
    ).filter(~col("_continues"))

    next_start_row = coalesce(lead("_row").over(ordered_window), col("_rows") + 1)
    return run_starts.select(
        key,
        row_number().over(ordered_window).alias("run_no"),
        *value_cols,
        col(date_col).alias("first_day"),
        coalesce(lead("_previous_day").over(ordered_window), "_final_day").alias(
            "last_day"
        ),
        (next_start_row - col("_row")).alias("n_rows"),
        lead(date_col).over(ordered_window).alias("next_first_day"),
    )
