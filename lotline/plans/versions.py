"""A type 2 slowly changing dimension (SCD2) that tracks each property's location history."""

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, struct, xxhash64

from lotline.operators.joins import lookup_join
from lotline.operators.merge import difference, upsert_by_key, get_matched_rows
from lotline.operators.runs import find_runs
from lotline.plans.snapshots import (
    LOAD_ORDER,
    deduplicate_daily_rows,
    filter_dated_rows,
)
from lotline.schemas import LOCATION_COLUMNS, PROPERTY_DAY
from lotline.sources.scratch import ScratchDir
from lotline.sources.table import Grain, Table

# The history columns required to build versions.
_HISTORY_COLUMNS = ("property_sk", *PROPERTY_DAY, *LOAD_ORDER, *LOCATION_COLUMNS)
_PROPERTY_LOCATION_COLUMNS = ("property_id", *LOCATION_COLUMNS)


def get_versions_table(spark: SparkSession, path: str, grain: Grain = "month") -> Table:
    """Return the SCD2 table, partitioned by ``valid_from``. It is far smaller than the history."""
    return Table(spark, path, "valid_from", grain)


def location_hash() -> Column:
    """Return a 64-bit hash that identifies a property's location and replaces it in shuffles."""
    return xxhash64(*LOCATION_COLUMNS, *map(isnull, LOCATION_COLUMNS)).alias(
        "location_hash"
    )


def build_location_versions(
    history_df: DataFrame, daily_df: DataFrame | None = None
) -> DataFrame:
    """Build one version per run of a property's consecutive snapshots with the same location.

    A version is valid from ``valid_from`` (inclusive) to ``valid_to`` (exclusive, null if current).
    Returning to an earlier location starts a new version. If the history is already deduplicated,
    pass its daily rows with their ``location_hash`` as ``daily_df``.
    """
    if daily_df is None:
        daily_df = deduplicate_daily_rows(
            history_df.select(*PROPERTY_DAY, *LOAD_ORDER, location_hash())
        )
    return _build_versions(daily_df, history_df)


def merge_location_versions(
    versions: Table, history_df: DataFrame, delta_df: DataFrame
) -> None:
    """Update the versions built from ``history_df`` to reflect an upsert of ``delta_df``.

    A late-arriving snapshot can split, merge or renumber versions, but only from its date onward.
    Each affected property is therefore replayed from its earliest changed date, on top of its
    earlier stored versions. Only changed versions are written.
    """
    versions.recover()
    history_df = history_df.select(*_HISTORY_COLUMNS)
    with ScratchDir(versions.spark, "versions") as scratch:
        delta_df = scratch.save(delta_df.select(*_HISTORY_COLUMNS))
        changed_df = delta_df.union(
            get_matched_rows(history_df, delta_df, ["property_sk"])
        )
        merged_df = upsert_by_key(history_df, delta_df, ["property_sk"])
        replay_versions(
            versions,
            lambda start_date: merged_df.filter(col("snapshot_date") >= start_date),
            changed_df,
        )


def replay_versions(
    versions: Table,
    read_history_since: Callable[[date], DataFrame],
    changed_df: DataFrame,
) -> None:
    """Recompute and upsert the versions affected by the property-days in ``changed_df``.

    ``read_history_since`` returns the history on or after a date. Only the rows of affected
    properties are deduplicated.
    """
    with ScratchDir(versions.spark, "versions") as scratch:
        first_changed_date = F.min("snapshot_date").alias("since")
        affected_df = scratch.save(
            filter_dated_rows(changed_df).groupBy("property_id").agg(first_changed_date)
        )
        start_date = affected_df.agg(F.min("since")).first()[0]
        if start_date is None:
            return
        recent_df = read_history_since(start_date)
        hashed_df = recent_df.select(*PROPERTY_DAY, location_hash(), *LOAD_ORDER)
        matched_df = lookup_join(
            hashed_df, affected_df, ["property_id"], "inner", spread_by=["row_id"]
        )
        replay_df = deduplicate_daily_rows(
            matched_df.filter("snapshot_date >= since")
        ).drop("since", *LOAD_ORDER)
        existing_df = versions.read().join(affected_df, "property_id")
        prior_versions_df = existing_df.filter("valid_from < since")
        daily_df = replay_df.union(
            prior_versions_df.select("property_id", "valid_from", location_hash())
        )
        locations_df = recent_df.select(*_PROPERTY_LOCATION_COLUMNS).union(
            versions.read().select(*_PROPERTY_LOCATION_COLUMNS)
        )
        rebuilt_df = _build_versions(daily_df, locations_df)
        diff_df = scratch.save(difference(rebuilt_df, existing_df.drop("since")))
        versions.upsert(
            diff_df.filter("surplus > 0").drop("surplus"),
            ["property_id", "valid_from"],
            key_fixes_date=True,
            remove=diff_df.filter("surplus < 0"),
        )


def join_versions_as_of(
    observations_df: DataFrame, versions_df: DataFrame
) -> DataFrame:
    """Count observations per property and day, and join the version valid on that date."""
    daily_df = (
        filter_dated_rows(observations_df)
        .groupBy(*PROPERTY_DAY)
        .agg(count("*").alias("n_rows"))
    )
    return with_valid_version(daily_df, versions_df, ["version", *LOCATION_COLUMNS])


def with_valid_version(
    daily_df: DataFrame, versions_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Add ``columns`` from the version valid on each property-day. ``version`` must come first.

    This as-of join uses a union and a window per property to avoid a range join.
    """
    version_starts_df = versions_df.select(
        "property_id",
        col("valid_from").alias("snapshot_date"),
        struct(*columns).alias("begun"),
    )
    running_window = Window.partitionBy("property_id").orderBy("snapshot_date")
    return (
        daily_df.unionByName(version_starts_df, allowMissingColumns=True)
        .withColumn("valid", F.max("begun").over(running_window))
        .filter(isnull("begun"))
        .select(*daily_df.columns, "valid.*")
    )


def _build_versions(daily_df: DataFrame, locations_df: DataFrame) -> DataFrame:
    """Build one version per run of ``location_hash``, with attributes from ``locations_df``."""
    lookup_df = (
        locations_df.select(*_PROPERTY_LOCATION_COLUMNS)
        .distinct()
        .select("*", location_hash())
    )
    runs_df = find_runs(daily_df, "property_id", "snapshot_date", ["location_hash"])
    return runs_df.join(lookup_df, ["property_id", "location_hash"]).select(
        "property_id",
        col("run_no").alias("version"),
        *LOCATION_COLUMNS,
        col("first_day").alias("valid_from"),
        col("next_first_day").alias("valid_to"),
        isnull("next_first_day").alias("is_current"),
    )
