"""Star schema fact tables and their joins to the dimensions."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, desc, desc_nulls_first, max_by, struct

from lotline.functions.text import blank_to_null
from lotline.functions.times import to_date_key, parse_epoch_millis, utc_date
from lotline.operators.columns import all_not_null
from lotline.operators.joins import lookup_join
from lotline.operators.ranking import first_per_key, latest_per_key
from lotline.plans.dimensions import (
    PROPERTY_ATTRIBUTES,
    date_attribute_columns,
    location_id,
)
from lotline.plans.snapshots import filter_dated_rows
from lotline.plans.staging import property_day_key
from lotline.schemas import AMOUNT, FACT_COLUMNS, MEASURES, PROPERTY_DAY
from lotline.sources.table import (
    UNDATED,
    Grain,
    PeriodWatermarks,
    Table,
    write_concurrently,
)

# The high-water mark of a fact table that exists but is empty.
INITIAL_FACT_WATERMARK = datetime(1900, 1, 1, tzinfo=UTC)


def get_fact_table(spark: SparkSession, path: str, grain: Grain = "day") -> Table:
    """Return the fact table at ``path``, partitioned by snapshot date."""
    return Table(spark, path, "snapshot_date", grain, marked=["digested_time"])


def build_snapshot_facts(history: DataFrame) -> DataFrame:
    """Select the measures of every history row, keeping ``row_id`` for lineage and tie-breaking."""
    renamed = history.withColumnRenamed("ingested_time", "digested_time")
    return renamed.select(*FACT_COLUMNS, "row_id")


def merge_facts(
    fact_table: Table, history: DataFrame | Table, full_refresh: bool = False
) -> None:
    """Build the snapshot fact table, or upsert the property days loaded since its last run.

    The last stored load is reprocessed in case more rows have arrived with the same timestamp.
    If ``history`` is a ``Table``, only the segments containing those loads are read.
    """
    is_table = isinstance(history, Table)
    period_watermarks = (
        _get_inherited_watermarks(fact_table, history) if is_table else None
    )
    if full_refresh or not fact_table.exists():
        facts = build_snapshot_facts(history.read() if is_table else history)
        fact_table.overwrite(facts, from_scan=True, period_marks=period_watermarks)
        return
    watermark = fact_table.high_water_mark("digested_time") or INITIAL_FACT_WATERMARK
    recent = (
        history.read_above("ingested_time", watermark, or_at=True)
        if is_table
        else history
    )
    delta = build_snapshot_facts(recent).filter(col("digested_time") >= watermark)
    fact_table.upsert(
        delta,
        PROPERTY_DAY,
        from_scan=is_table,
        period_marks=period_watermarks,
        key_fixes_date=True,
    )


def get_latest_facts(facts: DataFrame) -> DataFrame:
    """Return the latest fact per property. A null snapshot date ranks above all other dates."""
    order_by = [
        desc_nulls_first("snapshot_date"),
        desc("digested_time"),
        desc("row_id"),
    ]
    return first_per_key(facts, ["property_id"], order_by).select(*FACT_COLUMNS)


def deduplicate_daily_facts(facts: DataFrame) -> DataFrame:
    """Keep the most recently loaded fact per property and day, with its source row count."""
    latest = max_by(
        struct("digested_time", *MEASURES), struct("digested_time", "row_id")
    )
    return (
        filter_dated_rows(facts)
        .groupBy(*PROPERTY_DAY)
        .agg(latest.alias("winner"), count("*").alias("source_rows"))
        .select(*PROPERTY_DAY, "winner.*", "source_rows")
    )


def write_daily_facts(history: DataFrame, fact_table: Table, quarantine: Table) -> None:
    """Write one fact per property and day, and quarantine rows with a null id or date."""
    write_concurrently(
        fact_table.spark,
        lambda: fact_table.overwrite(
            deduplicate_daily_facts(build_snapshot_facts(history))
        ),
        lambda: quarantine.overwrite(
            history.filter(~all_not_null(*PROPERTY_DAY)).hint("rebalance")
        ),
    )


def join_dimensions(
    facts: DataFrame, property_dim: DataFrame, date_dim: DataFrame | None = None
) -> DataFrame:
    """Enrich every fact with its property and date attributes. Null join keys never match.

    Promoted listings cause skew, so their facts are spread across tasks. Date attributes depend
    only on the date, so they are computed directly if ``date_dim`` is not provided.
    """
    attributes = property_dim.select("property_id", *PROPERTY_ATTRIBUTES)
    joined = lookup_join(facts, attributes, ["property_id"], spread_by=["row_id"])
    enriched = joined.select(*FACT_COLUMNS, *PROPERTY_ATTRIBUTES)
    if date_dim is None:
        return enriched.withColumns(date_attribute_columns("snapshot_date"))
    dates = date_dim.withColumnRenamed("date_day", "snapshot_date")
    return lookup_join(enriched, dates, ["snapshot_date"], keys_like=facts)


def build_listing_facts(snapshots: DataFrame) -> DataFrame:
    """Return one price per property and day from the second source, with location and date keys."""
    changed_at = parse_epoch_millis(col("date_price_changed").cast("string"))
    keyed = snapshots.withColumn("changed_on", utc_date(changed_at)).withColumns(
        {
            "property_id": blank_to_null("property_id"),
            "price": col("price").try_cast(AMOUNT),
            "location_id": location_id(),
            "date_price_changed_id": to_date_key("changed_on"),
        }
    )
    # The source has no unique key, so the value columns break ties.
    tie_breakers = [
        "price",
        "location_id",
        "date_price_changed_id",
        "coming_soon",
        "contingent_type",
    ]
    order_by = ["loaded_at", "extracted_at", *tie_breakers]
    return latest_per_key(filter_dated_rows(keyed), PROPERTY_DAY, order_by).select(
        property_day_key().alias("property_listing_id"),
        "property_id",
        to_date_key("snapshot_date").alias("snapshot_date_id"),
        "location_id",
        "price",
        "coming_soon",
        "contingent_type",
        "date_price_changed_id",
    )


def _get_inherited_watermarks(
    fact_table: Table, history: Table
) -> PeriodWatermarks | None:
    """Derive fact watermarks from the history, if both tables partition every row identically."""
    mismatched_rows = history.read([UNDATED]).filter(col("snapshot_date").isNotNull())
    if fact_table.grain() != history.grain() or not mismatched_rows.isEmpty():
        return None
    watermarks = history.greatest_by_period("ingested_time")
    return {
        period: {"digested_time": watermark} for period, watermark in watermarks.items()
    }
