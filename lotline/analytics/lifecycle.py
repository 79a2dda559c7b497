"""Listing lifecycle analytics: status transitions, time to sale, relistings and stale listings."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    desc,
    expr,
    isnull,
    lag,
    lead,
    lit,
    median,
    product,
    row_number,
    when,
)

from lotline.functions.times import month_start
from lotline.operators.runs import find_runs
from lotline.plans.snapshots import (
    property_date_window,
    deduplicate_daily_rows,
    has_status,
    last_snapshot_date,
    latest_rows,
)
from lotline.schemas import FLAGS, FOR_RENT, FOR_SALE, OFF_MARKET, PENDING, SOLD


def compute_status_periods(history: DataFrame) -> DataFrame:
    """Return each property's periods of unchanged status, with the next status and days until it."""
    return _build_status_periods(deduplicate_daily_rows(history))


def status_transitions(history: DataFrame) -> DataFrame:
    """Compute the count, share and median days for each transition between known statuses."""
    periods = _build_status_periods(
        deduplicate_daily_rows(history).filter(col("listing_status") != "")
    )
    transitions = (
        periods.filter(~col("is_open"))
        .withColumnsRenamed(
            {"listing_status": "from_status", "next_status": "to_status"}
        )
        .groupBy("from_status", "to_status")
        .agg(
            count("*").alias("moves"), _median_days("days_to_next").alias("median_days")
        )
    )
    share = col("moves") / F.sum("moves").over(Window.partitionBy("from_status"))
    return transitions.select(
        "from_status", "to_status", "moves", share.alias("share"), "median_days"
    )


def get_first_listings(history: DataFrame) -> DataFrame:
    """Return each property's first daily for-sale row, with the days to each later outcome.

    ``days_to_pending``, ``days_to_sold`` and ``days_to_deal`` (the earlier of the two) use the first
    matching row, ``days_to_last_sold`` the last sold row, and ``days_observed`` the latest row.
    """
    snapshot_date = col("snapshot_date")
    unbounded_window = property_date_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    age = col("age")

    def age_if_status(*statuses: str) -> Column:
        return when(has_status(*statuses) & (age > 0), age)

    first_listed_date = F.min(when(has_status(FOR_SALE), snapshot_date)).over(
        unbounded_window
    )
    outcomes = {
        "days_to_pending": F.min(age_if_status(PENDING)),
        "days_to_sold": F.min(age_if_status(SOLD)),
        "days_to_deal": F.min(age_if_status(PENDING, SOLD)),
        "days_to_last_sold": F.max(age_if_status(SOLD)),
        "days_observed": F.max(age),
    }
    return (
        deduplicate_daily_rows(history)
        .withColumn("age", datediff(snapshot_date, first_listed_date))
        .withColumns(
            {name: outcome.over(unbounded_window) for name, outcome in outcomes.items()}
        )
        .filter(age == 0)
        .drop("age")
    )


def compute_cohort_funnel(
    history: DataFrame, horizons: tuple[int, ...] = (30, 60, 90)
) -> DataFrame:
    """Compute the listed, pending and sold funnel per monthly cohort, with sales per horizon."""
    return (
        get_first_listings(history)
        .groupBy(month_start("snapshot_date").alias("cohort_month"))
        .agg(
            count("*").alias("listed"),
            count("days_to_pending").alias("reached_pending"),
            count_if(expr("days_to_last_sold > days_to_pending")).alias(
                "sold_after_pending"
            ),
            *(
                count_if(col("days_to_sold") <= n).alias(f"sold_in_{n}")
                for n in horizons
            ),
        )
    )


def time_to_sale_survival(history: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier survival curve (share unsold after N days) by property type.

    Unsold listings are right-censored at their last observation.
    """
    duration_counts = (
        get_first_listings(history)
        .withColumn("duration_days", coalesce("days_to_sold", "days_observed"))
        .groupBy("property_type", "duration_days")
        .agg(count("*").alias("ending"), count("days_to_sold").alias("sold"))
    )
    type_window = Window.partitionBy("property_type")
    at_risk = F.sum("ending").over(type_window.orderBy(desc("duration_days")))
    survival = product(1 - col("sold") / col("at_risk")).over(
        type_window.orderBy("duration_days")
    )
    return duration_counts.withColumn("at_risk", at_risk).select(
        "property_type",
        "duration_days",
        "at_risk",
        "sold",
        (col("ending") - col("sold")).alias("censored"),
        survival.alias("unsold_share"),
    )


def summarize_outcomes_by_flag(history: DataFrame) -> DataFrame:
    """Summarize deal counts and median days to a deal by each flag's value at first listing."""
    flag_value = coalesce(col("flag").cast("string"), lit("unknown"))
    return (
        get_first_listings(history)
        .unpivot("days_to_deal", list(FLAGS), "flag_name", "flag")
        .groupBy("flag_name", flag_value.alias("flag_value"))
        .agg(
            count("*").alias("properties"),
            count("days_to_deal").alias("deals"),
            _median_days("days_to_deal").alias("median_days_to_deal"),
        )
    )


def find_relistings(history: DataFrame) -> DataFrame:
    """Return one row per relisting under the same property id after a sale or withdrawal."""
    lag_columns = {
        "previous_date": lag("snapshot_date").over(property_date_window()),
        "previous_status": lag("listing_status").over(property_date_window()),
        "previous_price": lag("price").over(property_date_window()),
    }
    return (
        deduplicate_daily_rows(history)
        .filter(has_status(FOR_SALE, SOLD, OFF_MARKET))
        .withColumns(lag_columns)
        .filter(has_status(FOR_SALE) & (col("previous_status") != FOR_SALE))
        .select(
            "property_id",
            row_number().over(property_date_window()).alias("relisting_no"),
            col("snapshot_date").alias("relisted_on"),
            "price",
            *lag_columns,
            datediff("snapshot_date", "previous_date").alias("days_between"),
        )
    )


def stale_listings(history: DataFrame, grace_days: int = 14) -> DataFrame:
    """Find active listings last seen more than ``grace_days`` before the latest snapshot date."""
    return (
        latest_rows(history)
        .filter(has_status(FOR_SALE, FOR_RENT, PENDING))
        .select(
            "property_id",
            "listing_status",
            "district",
            "price",
            col("snapshot_date").alias("last_seen"),
            datediff(last_snapshot_date(history), "snapshot_date").alias("days_unseen"),
        )
        .filter(col("days_unseen") > grace_days)
    )


def _build_status_periods(daily_rows: DataFrame) -> DataFrame:
    period_window = Window.partitionBy("property_id").orderBy("first_day")
    return find_runs(
        daily_rows, "property_id", "snapshot_date", ["listing_status"]
    ).select(
        "property_id",
        col("run_no").alias("spell_no"),
        "listing_status",
        "first_day",
        "last_day",
        col("n_rows").alias("snapshots"),
        lead("listing_status").over(period_window).alias("next_status"),
        datediff("next_first_day", "first_day").alias("days_to_next"),
        isnull("next_first_day").alias("is_open"),
    )


def _median_days(days_col: str) -> Column:
    """Use Spark's median: it keeps one counter per distinct value, and days have low cardinality."""
    return median(days_col)
