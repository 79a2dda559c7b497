"""Entry points that run the warehouse's models and jobs on a directory of input tables.

Inputs are read-only. Jobs that persist a table write it to a new directory under
``spark.checkpoint.dir`` and return the table as read back from there.
"""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline

from lotline.operators.merge import get_max_value
from lotline.plans import dimensions, facts, history, staging, versions
from lotline.plans.staging import LEGACY_EXTRAS, LEGACY_RENAMES, ListingSource
from lotline.plans.views import publish_view
from lotline.plans.warehouse import Warehouse
from lotline.quality.checks import QualityReport, Relationship, check_results
from lotline.schemas import FACT_COLUMNS
from lotline.sources.inputs import read_history, read_landing, read_legacy, read_rules
from lotline.sources.scratch import ScratchDir
from lotline.sources.table import Table


def staged_listings(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Clean and enrich each landing row and publish the result as a silver view."""
    source = ListingSource(read_landing(spark, data_dir), strict=strict)
    staged_df = staging.stage_listings(source, read_rules(spark, data_dir))
    return publish_view("staged_listings", staged_df)


def staged_legacy_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform the legacy source, with inferred types and fewer columns, to the staging schema."""
    source = ListingSource(
        read_legacy(spark, data_dir), keep=(), renames=LEGACY_RENAMES
    )
    return staging.stage_listings(source, read_rules(spark, data_dir))


def stage_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned ID, dates, source and property-day key of each landing row."""
    return staging.stage_identity(ListingSource(read_landing(spark, data_dir)))


def stage_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse landing prices, room counts, living areas and coordinates as exact numeric types."""
    source = ListingSource(read_landing(spark, data_dir))
    return source.select(source.numbers())


def stage_lot_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lot size of each landing row, converting acres to square feet."""
    source = ListingSource(read_landing(spark, data_dir))
    return source.select(source.lot_area())


def stage_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the street, city, state and zip code of each landing row."""
    source = ListingSource(read_landing(spark, data_dir))
    return source.select(source.address())


def stage_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each landing row's district and its source: provided, rule match, city or default."""
    source = ListingSource(read_landing(spark, data_dir))
    return staging.stage_district(source, read_rules(spark, data_dir))


def stage_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the media, agent and open-house flags of each landing row."""
    source = ListingSource(read_landing(spark, data_dir))
    return source.select(source.flags())


def stage_price_change_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the timestamp of each landing row's last price change."""
    source = ListingSource(read_landing(spark, data_dir))
    return source.select(source.price_change_time())


def staging_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split landing rows into accepted and quarantine tables and return every invalid value."""
    silver_path = _scratch_layer_path(spark, "silver")
    accepted = Table(spark, f"{silver_path}/accepted")
    quarantine = Table(spark, f"{silver_path}/quarantine")
    staging.quarantine_invalid_rows(
        ListingSource(read_landing(spark, data_dir)), accepted, quarantine
    )
    return quarantine.read().select("row_id", inline("failures"), "source_file")


def history_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge newly ingested listings into a copy of the history table and return it."""
    table = _copy_history(spark, data_dir)
    history.merge_history(table, _read_staged_listings(spark, data_dir))
    return table.read()


def history_merge_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the history rows the next merge would insert and update, per snapshot date."""
    staged_df = staging.stage_identity(ListingSource(read_landing(spark, data_dir)))
    return history.preview_merge(read_history(spark, data_dir), staged_df)


def history_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the history table from scratch, with one run per ingestion month of landing data."""
    table = history.get_history_table(
        spark, f"{_scratch_layer_path(spark, 'silver')}/listing_history"
    )
    history.catch_up_history(table, _read_staged_listings(spark, data_dir))
    return table.read()


def history_add_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the legacy source into a copy of the history, adding three columns to its schema."""
    table = _copy_history(spark, data_dir)
    source = ListingSource(
        read_legacy(spark, data_dir), keep=LEGACY_EXTRAS, renames=LEGACY_RENAMES
    )
    history.merge_history(
        table, staging.stage_listings(source, read_rules(spark, data_dir))
    )
    return table.read()


def history_backfill(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2025, 4, 15),
    last: date = date(2025, 4, 30),
) -> DataFrame:
    """Backfill a range of snapshot dates from the landing table into a copy of the history."""
    table = _copy_history(spark, data_dir)
    history.backfill_history(table, _read_staged_listings(spark, data_dir), first, last)
    return table.read()


def listing_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the latest full snapshot of each property as a silver view."""
    return publish_view(
        "listing_latest", history.get_latest_listings(read_history(spark, data_dir))
    )


def dim_property(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the property dimension from each property's last ingested location and type."""
    return _materialize_in_gold(
        "dim_property",
        dimensions.build_property_dimension(read_history(spark, data_dir)),
    )


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension covering the snapshot date range."""
    return _materialize_in_gold(
        "dim_date", dimensions.build_date_dimension(read_history(spark, data_dir))
    )


def dim_date_extended(
    spark: SparkSession, data_dir: str, fiscal_first_month: int = 7
) -> DataFrame:
    """Build the date dimension with weekday, quarter, weekend and fiscal attributes."""
    dim_date_df = dimensions.build_extended_date_dimension(
        read_history(spark, data_dir), fiscal_first_month
    )
    return _materialize_in_gold("dim_date_extended", dim_date_df)


def dim_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the location dimension, with a stable key per country, state, city and zip code."""
    return _materialize_in_gold(
        "dim_location",
        dimensions.build_location_dimension(read_legacy(spark, data_dir)),
    )


def dim_property_scd2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 table of property locations, with validity dates for each version."""
    return _write_versions_table(read_history(spark, data_dir)).read()


def dim_property_scd2_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge newly ingested listings into the SCD Type 2 table of property locations."""
    history_df = read_history(spark, data_dir)
    table = _write_versions_table(history_df)
    watermark = get_max_value(history_df, "ingested_time")
    incremental_df = history.filter_ingested_after(
        _read_staged_listings(spark, data_dir), watermark
    )
    versions.merge_location_versions(table, history_df, incremental_df)
    return table.read()


def location_version_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each property-day in the legacy source to the location version valid as of that day."""
    versions_df = versions.build_location_versions(read_history(spark, data_dir))
    return versions.join_versions_as_of(read_legacy(spark, data_dir), versions_df)


def fact_snapshot_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full load of the snapshot fact table from the measures of every history row."""
    table = facts.get_fact_table(
        spark, f"{_scratch_layer_path(spark, 'gold')}/fact_snapshot"
    )
    facts.merge_facts(table, read_history(spark, data_dir))
    return table.read().select(*FACT_COLUMNS)


def fact_snapshot_incremental(
    spark: SparkSession,
    data_dir: str,
    first_run_at: datetime = datetime(2025, 1, 15, 12, tzinfo=UTC),
) -> DataFrame:
    """Build the snapshot fact table as of ``first_run_at``, then merge in the later rows."""
    table = facts.get_fact_table(
        spark, f"{_scratch_layer_path(spark, 'gold')}/fact_snapshot"
    )
    history_df = read_history(spark, data_dir)
    facts.merge_facts(table, history_df.filter(col("ingested_time") < first_run_at))
    facts.merge_facts(table, history_df)
    return table.read().select(*FACT_COLUMNS)


def fact_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the latest fact row for each property as a gold view."""
    facts_df = facts.build_snapshot_facts(read_history(spark, data_dir))
    return publish_view("fact_latest", facts.get_latest_facts(facts_df))


def fact_one_row_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the snapshot fact table with exactly one row per property and day."""
    gold_path = _scratch_layer_path(spark, "gold")
    table = facts.get_fact_table(spark, f"{gold_path}/fact_daily")
    quarantine = Table(spark, f"{gold_path}/fact_daily_quarantine")
    facts.write_daily_facts(read_history(spark, data_dir), table, quarantine)
    return table.read()


def fact_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build daily price facts from the legacy source, with property, location and date keys."""
    facts_df = _materialize_in_gold(
        "fact_listing", facts.build_listing_facts(read_legacy(spark, data_dir))
    )
    models = {"fact_listing": facts_df, "dim_location": dim_location(spark, data_dir)}
    location_fk_check = Relationship(
        "fact_listing", "location_id", "dim_location", "location_id"
    )
    QualityReport.of(check_results([location_fk_check], models)).raise_if_failed()
    return facts_df


def star_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Denormalize snapshot facts into one wide table with property and date attributes."""
    history_df = read_history(spark, data_dir)
    dim_property_df = dimensions.build_property_dimension(history_df)
    return facts.join_dimensions(
        facts.build_snapshot_facts(history_df), dim_property_df
    )


def warehouse_backfill(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2025, 4, 15),
    last: date = date(2025, 5, 5),
) -> DataFrame:
    """Backfill a date range in a copy of the warehouse and return its wide fact table."""
    warehouse = _copy_warehouse(spark, data_dir, read_history(spark, data_dir))
    warehouse.backfill(first, last, merge_waiting=False)
    return warehouse.wide_facts()


def warehouse_load_rollback(
    spark: SparkSession,
    data_dir: str,
    start: datetime = datetime(2025, 6, 1, tzinfo=UTC),
    end: datetime = datetime(2025, 6, 8, tzinfo=UTC),
) -> DataFrame:
    """Load all landing rows, roll back a time range of loads and return the wide fact table."""
    warehouse = _copy_warehouse(
        spark,
        data_dir,
        history.get_latest_loads(_read_staged_listings(spark, data_dir)),
    )
    warehouse.withdraw(start, end)
    return warehouse.wide_facts()


def _copy_warehouse(
    spark: SparkSession, data_dir: str, snapshots: DataFrame
) -> Warehouse:
    warehouse = Warehouse(spark, ScratchDir(spark, "warehouse").path)
    warehouse.adopt(
        read_landing(spark, data_dir), snapshots, read_rules(spark, data_dir)
    )
    return warehouse


def _scratch_layer_path(spark: SparkSession, name: str) -> str:
    return f"{ScratchDir(spark, 'warehouse').path}/{name}"


def _read_staged_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    source = ListingSource(read_landing(spark, data_dir))
    return staging.stage_listings(source, read_rules(spark, data_dir))


def _copy_history(spark: SparkSession, data_dir: str) -> Table:
    table = history.get_history_table(
        spark, f"{_scratch_layer_path(spark, 'silver')}/listing_history"
    )
    table.overwrite(read_history(spark, data_dir), from_scan=True)
    return table


def _write_versions_table(snapshots: DataFrame) -> Table:
    spark = snapshots.sparkSession
    table = versions.get_versions_table(
        spark, f"{_scratch_layer_path(spark, 'gold')}/dim_property_versions"
    )
    table.overwrite(versions.build_location_versions(snapshots))
    return table


def _materialize_in_gold(name: str, df: DataFrame) -> DataFrame:
    table = Table(
        df.sparkSession, f"{_scratch_layer_path(df.sparkSession, 'gold')}/{name}"
    )
    table.overwrite(df)
    return table.read()
