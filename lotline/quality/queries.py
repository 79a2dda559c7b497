"""Queries that run the data quality checks and monitors on a directory of input tables."""

from collections.abc import Sequence
from datetime import UTC, datetime
from functools import reduce
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from lotline.plans.dimensions import build_date_dimension, build_property_dimension
from lotline.plans.facts import get_latest_facts, build_snapshot_facts
from lotline.plans.history import get_latest_listings
from lotline.plans.staging import ListingSource, stage_identity, stage_listings
from lotline.quality import checks, monitors, suite
from lotline.schemas import PROPERTY_DAY
from lotline.sources.inputs import read_history, read_landing, read_legacy, read_rules
from lotline.sources.scratch import ScratchDir


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the warehouse checks, log the overall outcome, and return one result per check."""
    history_df = read_history(spark, data_dir)
    facts_df = build_snapshot_facts(history_df)
    source = ListingSource(read_landing(spark, data_dir))
    models = {
        "staged_listings": stage_listings(source, read_rules(spark, data_dir)),
        "listing_history": history_df,
        "listing_latest": get_latest_listings(history_df),
        "dim_property": build_property_dimension(history_df),
        "dim_date": build_date_dimension(history_df),
        "fact_snapshot_full": facts_df,
        "fact_latest": get_latest_facts(facts_df),
    }
    results_df = ScratchDir(spark, "checks").save(
        checks.check_results(suite.WAREHOUSE_CHECKS, models)
    )
    return checks.QualityReport.of(results_df).results.drop("failing_rows")


def declared_checks_file(
    spark: SparkSession,
    data_dir: str,
    file: str = f"file:{Path(__file__).with_name('source_checks.toml')}",
    clock: datetime = datetime(2025, 8, 1, tzinfo=UTC),
    failing_rows: str = "",
) -> DataFrame:
    """Return the results of the checks declared in ``file``, saving failing rows for inspection."""
    tables = {
        "raw_listings": read_landing(spark, data_dir),
        "listing_history": read_history(spark, data_dir),
        "legacy_snapshots": read_legacy(spark, data_dir),
    }
    failing_rows_dir = failing_rows or ScratchDir(spark, "failing-rows").path
    report = suite.run_declared_checks(file, tables, clock, failing_rows_dir)
    return report.results.withColumnRenamed("model", "table_name")


def source_freshness(
    spark: SparkSession,
    data_dir: str,
    clock: datetime = datetime(2025, 8, 1, tzinfo=UTC),
) -> DataFrame:
    """Check the freshness of both sources and the history as of ``clock``."""
    sources = {
        "raw_listings": (read_landing(spark, data_dir), "ingested_time"),
        "listing_history": (read_history(spark, data_dir), "ingested_time"),
        "legacy_snapshots": (read_legacy(spark, data_dir), "loaded_at"),
    }
    freshness_dfs = (
        checks.freshness(df, loaded_at, clock).select(
            lit(name).alias("source_name"), "*"
        )
        for name, (df, loaded_at) in sources.items()
    )
    return reduce(DataFrame.union, freshness_dfs)


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return landed rows with a null ID, snapshot date or source file after cleaning."""
    models = {
        "staged_listings": stage_identity(ListingSource(read_landing(spark, data_dir)))
    }
    violation_dfs = (
        check.violations(models).withColumn("column_name", lit(*check.columns))
        for check in suite.STAGED_NOT_NULL
    )
    return reduce(DataFrame.union, violation_dfs).select(
        "row_id", "column_name", "source_file_key"
    )


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate surrogate keys in the history."""
    check = checks.Unique("listing_history", "property_sk")
    return check.violations({check.model: read_history(spark, data_dir)})


def check_unique_combination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate combinations of property, day and ETL run in the legacy source."""
    check = checks.UniqueCombination("legacy_snapshots", *PROPERTY_DAY, "etl_run_id")
    return check.violations({check.model: read_legacy(spark, data_dir)})


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return landed statuses and property types that are not among the accepted values."""
    source = ListingSource(read_landing(spark, data_dir))
    models = {"staged_listings": source.select(source.categories())}
    return _find_invalid_values(suite.STAGED_CATEGORIES, models, "bad_value")


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return IDs and dates in the legacy source that have no matching dimension row."""
    history_df = read_history(spark, data_dir)
    models = {
        "fact_snapshot_full": read_legacy(spark, data_dir),
        "dim_property": history_df.select("property_id"),
        "dim_date": build_date_dimension(history_df),
    }
    return _find_invalid_values(suite.FACT_FOREIGN_KEYS, models, "orphan_value")


def district_rule_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each district rule matches and is applied, to identify unused rules."""
    source = ListingSource(read_landing(spark, data_dir))
    return monitors.district_rule_usage(source, read_rules(spark, data_dir))


def snapshot_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each property and day with conflicting snapshots in the history."""
    return monitors.snapshot_conflicts(read_history(spark, data_dir))


def rows_behind_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return landed rows that incremental history merges will never pick up."""
    staged_df = stage_identity(ListingSource(read_landing(spark, data_dir)))
    return monitors.rows_behind_watermark(staged_df, read_history(spark, data_dir))


def history_rebuild_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return landed rows that differ between a full history rebuild and per-load merges."""
    return monitors.rebuild_drift(
        stage_identity(ListingSource(read_landing(spark, data_dir)))
    )


def daily_load_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily snapshot volumes, flagging missing and low-volume days."""
    return monitors.daily_load_volume(read_history(spark, data_dir))


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each landed field by month to detect dropped columns and format drift."""
    return monitors.column_profile(read_landing(spark, data_dir))


def source_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each legacy source record with the history as of its extraction time."""
    return monitors.reconcile_sources(
        read_legacy(spark, data_dir), read_history(spark, data_dir)
    )


def _find_invalid_values(
    column_checks: Sequence[checks.Check], models: checks.Models, name: str
) -> DataFrame:
    violation_dfs = (
        check.violations(models).select(
            lit(*check.columns).alias("column_name"),
            col(*check.columns).cast("string").alias(name),
            "n_rows",
        )
        for check in column_checks
    )
    return reduce(DataFrame.union, violation_dfs)
