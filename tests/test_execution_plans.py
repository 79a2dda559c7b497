"""Tests for the physical plan properties required to run at scale."""

import re

import pytest

from lotline.catalog import discover_queries
from lotline.plans.history import filter_ingested_after
from tests.support.helpers import get_physical_plan
from tests.support.tables import at

QUERIES = discover_queries()

REPORTS = """
    attribute_changes daily_inventory daily_load_volume district_rule_usage estimate_accuracy
    history_rebuild_drift listing_cohort_funnel listing_flag_outcomes listing_lifecycle
    location_version_lookup market_activity market_rollup monthly_market_flows
    point_in_time_restatements price_history_summary price_outliers price_trend relistings
    rent_yield rolling_price_trend rows_behind_watermark snapshot_diff source_reconciliation
    stale_listings star_join status_transitions time_to_sale_survival top_price_drops
""".split()


@pytest.mark.parametrize("name", REPORTS)
def test_reports_avoid_python_udfs_cross_joins_and_global_windows(
    spark, sample_dir, name
):
    plan = get_physical_plan(QUERIES[name](spark, sample_dir))
    assert not re.search("Python|Pandas|CartesianProduct|NestedLoopJoin", plan)
    assert not re.search(r"Sort .*\n.*Exchange SinglePartition", plan)


def test_staging_avoids_shuffle_and_pushes_down_watermark_filter(spark, sample_dir):
    plan = get_physical_plan(
        filter_ingested_after(
            QUERIES["staged_listings"](spark, sample_dir), at("2025-07-01")
        )
    )
    assert "Exchange" not in plan
    assert "GreaterThan(ingested_time" in plan


def test_staging_codegen_stays_under_jit_method_size_limit(spark, sample_dir, capsys):
    QUERIES["staged_listings"](spark, sample_dir).explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8000
    )


@pytest.mark.parametrize(
    "name", ["listing_latest", "fact_latest", "point_in_time", "relistings"]
)
def test_partial_deduplication_runs_before_first_shuffle(spark, sample_dir, name):
    pre_shuffle_plan = get_physical_plan(QUERIES[name](spark, sample_dir)).rpartition(
        "Exchange"
    )[2]
    assert re.search(r"WindowGroupLimit .* Partial", pre_shuffle_plan)


def test_reports_prune_columns_and_push_down_date_filters(spark, sample_dir):
    plan = get_physical_plan(QUERIES["point_in_time"](spark, sample_dir))
    assert "LessThanOrEqual(snapshot_date" in plan
    assert "street_address" not in plan


@pytest.mark.parametrize(
    "name", ["estimate_accuracy", "market_rollup", "price_outliers", "rent_yield"]
)
def test_exact_quantiles_scan_history_once(spark, sample_dir, name):
    result_df = QUERIES[name](spark, sample_dir)
    result_df.collect()
    assert (
        get_physical_plan(result_df)
        .partition("== Initial Plan ==")[0]
        .count("FileScan")
        == 1
    )
