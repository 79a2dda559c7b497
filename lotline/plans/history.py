"""The history table of cleaned snapshots, with its merge, backfill and rollback operations.

The surrogate key ``property_sk`` identifies a property and day. It is not unique: all rows from a
single merge are kept, while a later merge replaces all existing rows with matching keys.
"""

from collections.abc import Sequence
from datetime import UTC, date, datetime, time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    collect_set,
    count_if,
    lit,
    when,
)

from lotline.functions.times import month_start, utc_date
from lotline.operators.merge import get_max_value, get_matched_rows
from lotline.operators.ranking import all_latest_per_key, latest_per_key
from lotline.plans.facts import build_snapshot_facts
from lotline.plans.snapshots import LOAD_ORDER
from lotline.plans.staging import property_day_key
from lotline.sources.scratch import ScratchDir
from lotline.sources.table import UNDATED, Grain, Table

LISTING_RECENCY_ORDER = ("snapshot_date", "extracted_at", *LOAD_ORDER)


def get_history_table(spark: SparkSession, path: str, grain: Grain = "day") -> Table:
    """Return the history table at ``path``, partitioned by snapshot date.

    The date is part of the key, so a merge only reads the partitions for its own dates. A migrated
    row may have a key that does not match its id and date. Such rows are stored in the undated
    partition, which every merge reads.
    """
    return get_keyed_table(spark, path, "property_sk", grain, marked=LOAD_ORDER)


def get_keyed_table(
    spark: SparkSession, path: str, key: str, grain: Grain, marked: Sequence[str] = ()
) -> Table:
    """Return a property-day table whose dated partitions derive ``key`` from id and date."""
    return Table(
        spark,
        path,
        snapshot_date_if_key_matches(key),
        grain,
        marked,
        implied={key: property_day_key()},
    )


def snapshot_date_if_key_matches(key: str) -> Column:
    """Return the snapshot date if ``key`` matches the key derived from id and date, else null."""
    return when(col(key) == property_day_key(), col("snapshot_date"))


def filter_ingested_after(df: DataFrame, watermark: datetime | None) -> DataFrame:
    """Return the rows ingested strictly after ``watermark``, or all rows if it is ``None``."""
    return df if watermark is None else df.filter(col("ingested_time") > watermark)


def merge_history(
    history: Table, staged: DataFrame, full_refresh: bool = False
) -> None:
    """Upsert the staged rows ingested after the history's high-water mark.

    They replace existing rows with matching keys regardless of snapshot date, and new columns are
    added to the schema. A missing or empty history, or a full refresh, loads all staged rows.
    """
    if full_refresh or not history.exists():
        history.overwrite(staged, from_scan=True)
        return
    delta = filter_ingested_after(staged, history.high_water_mark("ingested_time"))
    history.upsert(delta, ["property_sk"], key_fixes_date=True)


def catch_up_history(
    history: Table, staged: DataFrame, full_refresh: bool = False
) -> None:
    """Process a backlog with one merge per UTC ingestion month, oldest first.

    Each merge commits before the next begins, so an interrupted catch-up resumes where it stopped.
    """
    watermark = None if full_refresh else history.high_water_mark("ingested_time")
    next_month = add_months(month_start(utc_date("ingested_time")), 1)
    months = (
        filter_ingested_after(staged, watermark).agg(collect_set(next_month)).first()[0]
    )
    cutoffs = [datetime.combine(month, time.min, UTC) for month in sorted(months)]
    earlier_batches = [
        staged.filter(col("ingested_time") < cutoff) for cutoff in cutoffs[:-1]
    ]
    for batch_index, batch in enumerate([*earlier_batches, staged]):
        merge_history(history, batch, full_refresh and batch_index == 0)


def upsert_latest_loads(
    history: Table,
    staged: DataFrame,
    fact_table: Table | None = None,
    delete_condition: Column | None = None,
) -> None:
    """Upsert staged rows in any arrival order, keeping the latest load per key.

    Unlike ``merge_history``, this needs no high-water mark: a late-arriving older load replaces
    nothing, and merging the same rows again is idempotent. For the keys in ``staged``, rows that
    match ``delete_condition`` are deleted from the history or never inserted.

    An optional ``fact_table`` that mirrors the history receives the same change first. If the job
    fails between the two writes, a retry derives the same change from the unmodified history.
    """
    with ScratchDir(history.spark, "merge") as scratch:
        incoming = scratch.save(staged)
        existing = incoming.limit(0)
        if history.recover():
            candidates = history.read({*history.periods_of(incoming), UNDATED})
            existing = scratch.save(
                get_matched_rows(candidates, incoming, ["property_sk"])
            )
        combined = _union_and_deduplicate(existing, incoming)
        latest = get_latest_loads(
            combined if delete_condition is None else combined.filter(~delete_condition)
        )
        if fact_table is not None:
            latest = scratch.save(latest)
            fact_table.upsert(
                build_snapshot_facts(latest),
                ["row_id"],
                key_fixes_date=True,
                remove=existing,
            )
        history.upsert(latest, ["property_sk"], key_fixes_date=True, remove=existing)


def roll_back_history_rows(
    history: Table,
    bad_rows: DataFrame,
    staged: DataFrame,
    fact_table: Table,
    delete_condition: Column,
) -> None:
    """Roll back each key in ``bad_rows`` to its latest load not matching ``delete_condition``."""
    replacements = get_matched_rows(staged, bad_rows, ["property_sk"])
    # Include the bad rows to cover keys whose loads are no longer in the landing table.
    incoming = replacements.unionByName(bad_rows, allowMissingColumns=True)
    upsert_latest_loads(history, incoming, fact_table, delete_condition)


def backfill_history(
    history: Table, staged: DataFrame, start_date: date, end_date: date
) -> None:
    """Backfill an inclusive range of snapshot dates, ignoring the high-water mark.

    Each key keeps its latest load among the existing and staged rows in the range. Other dates are
    unchanged, and only the affected partitions are rewritten. New loads in the range advance the
    high-water mark, so merge any pending loads for other dates first.
    """
    if start_date > end_date:
        raise ValueError(f"the range from {start_date} to {end_date} is empty")
    history.recover()
    existing = history.read_between("snapshot_date", start_date, end_date)
    incoming = staged.filter(col("snapshot_date").between(start_date, end_date))
    with ScratchDir(history.spark, "backfill") as scratch:
        backfilled = get_latest_loads(
            scratch.save(_union_and_deduplicate(existing, incoming))
        )
        overwrite_date_range(history, backfilled, start_date, end_date)


def overwrite_date_range(
    table: Table, df: DataFrame, start_date: date, end_date: date
) -> None:
    """Replace a range of snapshot dates with ``df``, rewriting only the affected partitions."""
    periods = table.periods_of(
        table.read_between("snapshot_date", start_date, end_date)
    )
    in_range = coalesce(col("snapshot_date").between(start_date, end_date), lit(False))
    out_of_range_rows = table.read(periods).filter(~in_range)
    table.replace_periods(
        out_of_range_rows.unionByName(df, allowMissingColumns=True), periods
    )


def preview_merge(history: DataFrame, staged: DataFrame) -> DataFrame:
    """Dry-run the next merge, counting the rows it would add and replace per snapshot date."""
    columns = ["snapshot_date", "property_sk"]
    delta = filter_ingested_after(
        staged, get_max_value(history, "ingested_time")
    ).select(*columns)
    replaced = get_matched_rows(history.select(*columns), delta, ["property_sk"])
    is_new = col("is_new")
    return (
        delta.withColumn("is_new", lit(True))
        .union(replaced.withColumn("is_new", lit(False)))
        .groupBy("snapshot_date")
        .agg(
            count_if(is_new).alias("rows_added"),
            count_if(~is_new).alias("rows_replaced"),
        )
    )


def get_latest_listings(history: DataFrame) -> DataFrame:
    """Return the latest snapshot per property. Backfilling an older date never replaces it."""
    latest = latest_per_key(history, ["property_id"], LISTING_RECENCY_ORDER)
    return latest.withColumn("row_num", lit(1).cast("bigint"))


def get_latest_loads(df: DataFrame) -> DataFrame:
    """Return all rows from each key's latest load."""
    return all_latest_per_key(df, ["property_sk"], "ingested_time", "row_id")


def _union_and_deduplicate(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Union both inputs, keeping the more recently cleaned incoming row for a shared ``row_id``."""
    existing_only = existing.join(incoming.select("row_id"), "row_id", "left_anti")
    return incoming.unionByName(existing_only, allowMissingColumns=True)
