"""Query entry points that run each report on the listing history in an input directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lotline.analytics import lifecycle, market, past, places, prices, sketches
from lotline.plans.dimensions import build_property_dimension
from lotline.plans.facts import get_latest_facts, build_snapshot_facts
from lotline.sources.inputs import read_history
from lotline.sources.scratch import ScratchDir
from lotline.sources.table import Table


def price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly asking price trends by district."""
    history = read_history(spark, data_dir)
    return prices.price_trend(history, build_property_dimension(history))


def rolling_price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each district's asking price per square foot over a trailing 28-day window."""
    return prices.rolling_price_trend(read_history(spark, data_dir))


def price_history_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each property's asking prices: first, last, min, max, cuts and increases."""
    return prices.price_history_summary(read_history(spark, data_dir))


def top_price_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten largest asking price drops per district and month."""
    return prices.top_price_drops(read_history(spark, data_dir))


def estimate_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the accuracy of published value estimates against sale prices, by district."""
    return prices.estimate_accuracy(read_history(spark, data_dir))


def sale_to_list_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ratio of sale price to last asking price per district and month."""
    return prices.sale_to_list_ratio(read_history(spark, data_dir))


def rent_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the gross rental yield of homes for sale by district and property type."""
    return prices.rent_yield(read_history(spark, data_dir))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find price-per-square-foot outliers by district, such as data entry errors or unusual homes."""
    return prices.price_outliers(read_history(spark, data_dir))


def market_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize listings, prices and days on market by district and status from the latest facts."""
    history = read_history(spark, data_dir)
    latest_facts = get_latest_facts(build_snapshot_facts(history))
    return market.market_activity(latest_facts, build_property_dimension(history))


def market_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up counts and prices of homes for sale by zip code, city, state and overall."""
    return market.market_rollup(read_history(spark, data_dir))


def daily_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily inventory by district and status, forward-filling days the scraper missed."""
    return market.daily_inventory(read_history(spark, data_dir))


def monthly_market_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute new listings, deals, sales, withdrawals and months of supply by district and month."""
    return market.monthly_market_flows(read_history(spark, data_dir))


def point_in_time(
    spark: SparkSession, data_dir: str, day: date = date(2024, 12, 31)
) -> DataFrame:
    """Return the state of each property as of a given date."""
    return past.point_in_time(read_history(spark, data_dir, (date.min, day)), day)


def point_in_time_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find month-end report rows that were restated by late-arriving data and backfills."""
    return past.find_month_end_restatements(read_history(spark, data_dir))


def snapshot_diff(
    spark: SparkSession,
    data_dir: str,
    old: date = date(2025, 2, 28),
    new: date = date(2025, 3, 31),
) -> DataFrame:
    """Return the properties added, removed or changed between two dates."""
    history = read_history(
        spark,
        data_dir,
        past.get_valid_snapshot_range(old),
        past.get_valid_snapshot_range(new),
    )
    return past.snapshot_diff(history, old, new)


def attribute_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a change log of each property's price, status, size, type and location."""
    return past.attribute_changes(read_history(spark, data_dir))


def listing_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each property's history into periods of unchanged listing status."""
    return lifecycle.compute_status_periods(read_history(spark, data_dir))


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the frequency and timing of listing status transitions."""
    return lifecycle.status_transitions(read_history(spark, data_dir))


def listing_cohort_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the listed, pending and sold funnel for each monthly cohort of new listings."""
    return lifecycle.compute_cohort_funnel(read_history(spark, data_dir))


def relistings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find homes that were relisted after being sold or withdrawn."""
    return lifecycle.find_relistings(read_history(spark, data_dir))


def stale_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find listings that are still marked active but missing from recent scrapes."""
    return lifecycle.stale_listings(read_history(spark, data_dir))


def time_to_sale_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of listings still unsold after N days, by property type."""
    return lifecycle.time_to_sale_survival(read_history(spark, data_dir))


def listing_flag_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare listing outcomes with and without tours, photos, video, agents and open houses."""
    return lifecycle.summarize_outcomes_by_flag(read_history(spark, data_dir))


def nearby_comparables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest sold homes of the same type within 1 km of each home for sale."""
    return places.nearby_comparables(
        read_history(spark, data_dir), ScratchDir(spark, "comparables")
    )


def listing_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contiguous areas of high listing density, regardless of district boundaries."""
    return places.find_listing_hotspots(
        read_history(spark, data_dir), ScratchDir(spark, "hotspots")
    )


def duplicate_property_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group property ids that refer to the same home."""
    scratch = ScratchDir(spark, "duplicates")
    return places.duplicate_property_groups(read_history(spark, data_dir), scratch)


def approx_distinct_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct properties by district and month, with totals, from stored sketches."""
    sketch_table = Table(spark, ScratchDir(spark, "property-sketches").path)
    sketch_table.overwrite(sketches.property_sketches(read_history(spark, data_dir)))
    return sketches.estimate_distinct_properties(sketch_table.read())


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price quantiles over all snapshots by district and status."""
    return sketches.estimate_price_quantiles(read_history(spark, data_dir))


def approx_frequent_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find promoted listings that are overrepresented and would skew unweighted statistics."""
    return sketches.find_frequent_listings(read_history(spark, data_dir))
