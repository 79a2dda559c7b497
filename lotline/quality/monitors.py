"""Monitoring reports for load, rule and source issues that data quality checks do not catch."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    date_add,
    explode,
    expr,
    isnull,
    lead,
    length,
    lit,
    lower,
    map_from_arrays,
    row_number,
    sequence,
    trim,
    unix_micros,
    when,
)

from lotline.functions.text import blank_to_null
from lotline.functions.times import MICROS_PER_DAY, month_start, utc_date
from lotline.operators.asof import asof_join
from lotline.operators.columns import all_not_null, conform_columns
from lotline.operators.joins import lookup_join, null_safe_join
from lotline.operators.keywords import (
    rule_precedence_order,
    deduplicate_rules,
    match_rules,
)
from lotline.operators.merge import get_max_value
from lotline.plans.dimensions import build_date_spine
from lotline.plans.snapshots import filter_dated_rows
from lotline.plans.staging import ListingSource, to_keyword_rules
from lotline.schemas import LISTING_FIELDS, LOAD_KEY, PROPERTY_DAY
from lotline.sources.deliveries import get_unknown_columns

# Columns that must match across snapshots of the same property and day.
CONFLICT_CHECK_COLUMNS = (
    "bathrooms",
    "bedrooms",
    "listing_status",
    "living_area",
    "price",
    "property_type",
)


def district_rule_usage(source: ListingSource, rules_df: DataFrame) -> DataFrame:
    """Count each district rule's matching rows, and the rows and properties it ranks first for."""
    rules_df = deduplicate_rules(to_keyword_rules(rules_df))
    addresses_df = source.rows.groupBy(
        lower(trim(source.text("address"))).alias("address"),
        blank_to_null(source.text("property_id")).alias("property_id"),
    ).count()
    rank_window = Window.partitionBy("address", "property_id").orderBy(
        *rule_precedence_order()
    )
    is_top_match = col("place") == 1
    usage_df = (
        match_rules(addresses_df, "address", rules_df)
        .withColumn("place", row_number().over(rank_window))
        .groupBy(*rules_df.columns)
        .agg(
            F.sum("count").alias("matched_rows"),
            F.sum(when(is_top_match, col("count"))).alias("won_rows"),
            count_distinct(when(is_top_match, col("property_id"))).alias(
                "won_properties"
            ),
        )
    )
    return (
        null_safe_join(rules_df, usage_df, rules_df.columns, "left")
        .fillna(0, ["matched_rows", "won_rows", "won_properties"])
        .withColumnRenamed("label", "district")
    )


def snapshot_conflicts(history_df: DataFrame) -> DataFrame:
    """Return each property and day with conflicting snapshots, listing the columns that differ."""

    def has_conflict(name: str) -> Column:
        is_partially_null = count(name).between(1, count("*") - 1)
        return is_partially_null | (F.min(name) != F.max(name))

    conflicts = concat_ws(
        ",", *(when(has_conflict(c), c) for c in CONFLICT_CHECK_COLUMNS)
    )
    return (
        filter_dated_rows(history_df)
        .groupBy(*PROPERTY_DAY)
        .agg(
            conflicts.alias("conflicts"),
            count("*").alias("n_rows"),
            count_distinct("ingested_time").alias("n_loads"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
        )
        .filter(col("conflicts") != "")
    )


def rows_behind_watermark(staged_df: DataFrame, history_df: DataFrame) -> DataFrame:
    """Return unmerged rows loaded at or before the watermark, which incremental merges skip.

    ``day_missing`` is true when the history has no rows for that property and day, in which case
    a backfill is needed.
    """
    watermark = lit(get_max_value(history_df, "ingested_time")).cast("timestamp")
    history_keys_df = history_df.select(
        "property_sk", lit(False).alias("day_missing")
    ).distinct()
    late_df = staged_df.filter(col("ingested_time") <= watermark)
    # Row IDs increase with each load, so this lower bound lets the scan skip most of the history.
    pruned_df = history_df.filter(
        col("row_id") >= late_df.agg(F.min("row_id")).scalar()
    )
    return (
        lookup_join(late_df, history_keys_df, ["property_sk"], spread_by=["row_id"])
        .join(pruned_df.select("row_id"), "row_id", "left_anti")
        .fillna(True, "day_missing")
        .select(
            "row_id", *PROPERTY_DAY, "ingested_time", "source_file_key", "day_missing"
        )
    )


def rebuild_drift(staged_df: DataFrame) -> DataFrame:
    """Return rows that a full rebuild keeps but per-load merges replace, with ``replaced_at``."""
    join_keys = ["property_sk", "ingested_time"]
    load_window = Window.partitionBy("property_sk").orderBy("ingested_time")
    replaced_loads_df = (
        staged_df.select(*join_keys)
        .distinct()
        .withColumn("replaced_at", lead("ingested_time").over(load_window))
        .filter(all_not_null("replaced_at"))
    )
    drift_df = lookup_join(
        staged_df, replaced_loads_df, join_keys, "inner", spread_by=["row_id"]
    )
    return drift_df.select("row_id", *PROPERTY_DAY, *join_keys, "replaced_at")


def daily_load_volume(history_df: DataFrame, lookback_days: int = 7) -> DataFrame:
    """Return the load volume and status for each calendar day.

    A day is ``missing`` if it has no rows, or ``thin`` if its property count is below half the
    trailing average.
    """
    delay_micros = unix_micros("ingested_time") - unix_micros("extracted_at")
    volumes_df = history_df.groupBy(col("snapshot_date").alias("date_day")).agg(
        count("*").alias("n_rows"),
        count_distinct("property_id").alias("properties"),
        count_distinct("source_file_key").alias("n_files"),
        count_if(delay_micros > MICROS_PER_DAY).alias("late_rows"),
    )
    daily_df = (
        build_date_spine(history_df).join(volumes_df, "date_day", "left").fillna(0)
    )

    # Explode each day to its own date and every later date whose trailing average includes it.
    is_current_day = col("ahead") == 0
    metrics = volumes_df.columns[1:]
    with_baseline_df = (
        daily_df.withColumn("ahead", explode(sequence(lit(0), lit(lookback_days))))
        .groupBy(date_add("date_day", col("ahead")).alias("date_day"))
        .agg(
            *(F.max(when(is_current_day, col(name))).alias(name) for name in metrics),
            avg(when(~is_current_day, col("properties"))).alias("usual_properties"),
        )
        .filter(all_not_null("n_rows"))
    )
    status = (
        when(col("n_rows") == 0, "missing")
        .when(col("properties") * 2 < col("usual_properties"), "thin")
        .otherwise("ok")
    )
    return with_baseline_df.withColumn("status", status)


def column_profile(landing_df: DataFrame) -> DataFrame:
    """Profile each listing field by load month: null, blank and distinct counts, and max length."""
    fields_df = conform_columns(landing_df, ["ingested_time"], LISTING_FIELDS)
    value, row_count = col("value"), col("count")

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, row_count).otherwise(0))

    return (
        fields_df.withColumn("load_month", month_start(utc_date("ingested_time")))
        .unpivot("load_month", list(LISTING_FIELDS), "column_name", "value")
        .groupBy("load_month", "column_name", "value")
        .count()
        .groupBy("load_month", "column_name")
        .agg(
            F.sum(row_count).alias("n_rows"),
            count_rows_where(value.isNull()).alias("null_rows"),
            count_rows_where(trim(value) == "").alias("blank_rows"),
            count(value).alias("distinct_values"),
            F.max(length(value)).alias("max_length"),
        )
    )


def reconcile_sources(
    secondary_df: DataFrame,
    history_df: DataFrame,
    tolerance: timedelta = timedelta(days=14),
) -> DataFrame:
    """Compare a secondary source's prices and statuses with the history using an as-of join."""
    columns = ["property_id", "extracted_at", "price", "listing_status"]
    valid_df = secondary_df.filter(all_not_null("property_id", "extracted_at"))
    joined_df = asof_join(
        valid_df.select(*columns).distinct(),
        history_df.select(*columns, "row_id"),
        "property_id",
        "extracted_at",
        tolerance=tolerance,
        tie_break=["row_id"],
        output="known",
    )
    is_equal = expr("price <=> known.price AND listing_status <=> known.listing_status")
    outcome = (
        when(isnull("known"), "unmatched").when(is_equal, "same").otherwise("different")
    )
    return joined_df.select(
        *columns,
        col("known.extracted_at").alias("history_extracted_at"),
        col("known.price").alias("history_price"),
        col("known.listing_status").alias("history_status"),
        outcome.alias("outcome"),
    )


def unknown_column_values(landing_df: DataFrame, history_df: DataFrame) -> DataFrame:
    """Return each landed value of the retained unknown CSV columns with any history value."""
    headers = get_unknown_columns(landing_df)

    def unpivot(df: DataFrame, value_col: str, *id_cols: str) -> DataFrame:
        columns = [column for column in headers if column in df.columns]
        by_header = map_from_arrays(lit([headers[c] for c in columns]), array(*columns))
        entries = explode(by_header.cast("map<string, string>")).alias(
            "column_name", value_col
        )
        return df.select("row_id", *id_cols, entries).filter(col(value_col).isNotNull())

    values_df = unpivot(landing_df, "landed_value", *LOAD_KEY, "source_file")
    joined_df = values_df.join(
        unpivot(history_df, "history_value"), ["row_id", "column_name"], "left"
    )
    return joined_df.select(*values_df.columns[1:], "history_value")
