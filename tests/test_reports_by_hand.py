"""Tests comparing every report and monitor with hand-computed results on synthetic listings.

Property ``a`` drops in price from 100 to 80, sells for 84 and is relisted at 120. Property ``b``
rises from 200 to 300 and has no later snapshots. ID ``c`` is a single sale at the address of ``a``.
"""

from datetime import date

import pytest

from lotline.analytics import places, prices
from lotline.catalog import discover_queries
from lotline.sources.inputs import read_history
from tests.support.tables import at, make_df, make_snapshot, write_tables

JAN, FEB, MAR = (date(2025, month, 1) for month in (1, 2, 3))


def make_history_row(row_id, property_id, day, status, price, **overrides):
    defaults = {
        "extracted_at": at(f"2025-{day}T11:00"),
        "street_address": "2 Oak Ave" if property_id == "b" else "1 Quay Rd",
        "latitude": 36.002 if property_id == "b" else 36.001,
        "longitude": -115.001,
        "zip_code": "00272",
        "district": "Elm",
        "property_type": "CONDO",
        "living_area": 10,
        "rent_estimate": 1,
        "has_video": property_id == "a",
    }
    attributes = defaults | {"listing_status": status, "price": price} | overrides
    return make_snapshot(row_id, property_id, f"2025-{day}", **attributes)


def make_raw_row(row_id, property_id, day, ingested_day, address=None):
    time_fields = {
        "snapshot_date": f"2025-{day}",
        "ingested_time": at(f"2025-{ingested_day}"),
    }
    return {
        "row_id": row_id,
        "property_id": property_id,
        "address": address,
        **time_fields,
    }


def make_legacy_row(day, price):
    extracted_at = at(f"2025-{day}T12:00")
    return {
        "property_id": "b",
        "extracted_at": extracted_at,
        "price": price,
        "listing_status": "FOR_SALE",
    }


TABLES = {
    "listing_history": [
        make_history_row(1, "a", "01-01", "FOR_SALE", 100, value_estimate=90),
        make_history_row(2, "a", "01-11", "FOR_SALE", 80),
        make_history_row(
            3, "a", "01-21", "PENDING", 80, ingested_time=at("2025-02-03")
        ),
        make_history_row(4, "a", "02-10", "SOLD", 84),
        make_history_row(5, "a", "03-20", "FOR_SALE", 120, days_listed=4),
        make_history_row(6, "b", "01-01", "FOR_SALE", 2000),
        make_history_row(7, "b", "01-01", "FOR_SALE", 200),
        make_history_row(8, "b", "02-20", "FOR_SALE", 300, days_listed=-1),
        make_history_row(9, "c", "03-01", "SOLD", 95),
    ],
    "raw_listings": [
        make_raw_row(10, "d", "03-02", "03-02"),
        make_raw_row(11, "b", "01-01", "03-21", "1 Old Quay"),
        make_raw_row(12, " b", "01-01", "03-22", "1 Quay"),
    ],
    "district_rules": [
        {"keyword": "Quay", "district": "The Quays", "priority": 2},
        {"keyword": "old", "district": "Old Town", "priority": 1},
    ],
    "legacy_snapshots": [
        make_legacy_row("01-02", 200),
        make_legacy_row("01-03", 7),
        make_legacy_row("01-20", 200),
    ],
}

# Maps each query name to (result filter, columns to compare, expected rows).
EXPECTED_RESULTS = {
    "price_trend": (
        "true",
        "month_start snapshots properties median_price median_ratio",
        [(JAN, 3, 2, 100, None), (FEB, 1, 1, 300, 3), (MAR, 1, 1, 120, 0.4)],
    ),
    "rolling_price_trend": (
        "date_day IN ('2025-01-28', '2025-01-29')",
        "snapshots properties price_per_sqft",
        [(1, 1, 8), (3, 2, 380 / 30)],
    ),
    "price_history_summary": (
        "true",
        "property_id first_price last_price min_price cuts raises largest_cut",
        [("a", 100, 120, 80, 1, 1, 20), ("b", 200, 300, 200, 0, 1, None)],
    ),
    "top_price_drops": ("true", "property_id old_price drop_amount", [("a", 100, 20)]),
    "estimate_accuracy": (
        "true",
        "sales median_error within_5_percent within_10_percent",
        [(1, 6 / 84, 0, 1)],
    ),
    "sale_to_list_ratio": (
        "true",
        "month_start sales above_asking below_asking median_ratio",
        [(FEB, 1, 1, 0, 1.05)],
    ),
    "rent_yield": (
        "true",
        "properties median_price median_yield",
        [(2, 210, (0.1 + 0.04) / 2)],
    ),
    "market_activity": (
        "true",
        "listing_status listings mean_price mean_price_per_sqft mean_days_listed",
        [("FOR_SALE", 2, 210, 21, 4), ("SOLD", 1, 95, 9.5, None)],
    ),
    "market_rollup": (
        "area_level IN ('all', 'zip')",
        "area_level zip_code listings total_price",
        [("all", None, 2, 420), ("zip", "00272", 2, 420)],
    ),
    "daily_inventory": (
        "date_day IN ('2025-01-11', '2025-01-14', '2025-01-15')",
        "properties carried total_price",
        [(1, 1, 80), (2, 1, 280), (2, 2, 280)],
    ),
    "monthly_market_flows": (
        "true",
        "month_start listed went_pending sold inventory months_of_supply",
        [(JAN, 2, 1, 0, 1, None), (FEB, 0, 0, 1, 1, 1), (MAR, 1, 0, 1, 1, 1)],
    ),
    "point_in_time_restatements": (
        "true",
        "report_date property_id known_status final_status",
        [(date(2025, 1, 31), "a", "FOR_SALE", "PENDING")],
    ),
    "snapshot_diff": (
        "true",
        "property_id change_kind",
        [("a", "added"), ("b", "removed")],
    ),
    "attribute_changes": (
        "snapshot_date = '2025-02-10'",
        "attribute old_value new_value",
        [("listing_status", "PENDING", "SOLD"), ("price", "80.00", "84.00")],
    ),
    "listing_lifecycle": (
        "property_id = 'a'",
        "spell_no snapshots next_status days_to_next",
        [
            (1, 2, "PENDING", 20),
            (2, 1, "SOLD", 20),
            (3, 1, "FOR_SALE", 38),
            (4, 1, None, None),
        ],
    ),
    "status_transitions": (
        "true",
        "from_status to_status share median_days",
        [
            ("FOR_SALE", "PENDING", 1, 20),
            ("PENDING", "SOLD", 1, 20),
            ("SOLD", "FOR_SALE", 1, 38),
        ],
    ),
    "listing_cohort_funnel": (
        "true",
        "cohort_month listed reached_pending sold_after_pending sold_in_30 sold_in_60",
        [(JAN, 2, 1, 1, 0, 1)],
    ),
    "relistings": (
        "true",
        "property_id price previous_price days_between",
        [("a", 120, 84, 38)],
    ),
    "stale_listings": ("true", "property_id days_unseen", [("b", 28)]),
    "time_to_sale_survival": (
        "true",
        "duration_days at_risk sold censored unsold_share",
        [(40, 2, 1, 0, 0.5), (50, 1, 0, 1, 0.5)],
    ),
    "listing_flag_outcomes": (
        "flag_name = 'has_video'",
        "flag_value properties deals median_days_to_deal",
        [("false", 1, 0, None), ("true", 1, 1, 20)],
    ),
    "nearby_comparables": (
        "true",
        "property_id comparable_id round(distance_m)",
        [("a", "c", 0), ("b", "c", 111)],
    ),
    "duplicate_property_groups": (
        "true",
        "property_id group_id group_size",
        [("a", "a", 2), ("b", "b", 1), ("c", "a", 2)],
    ),
    "history_merge_preview": (
        "true",
        "snapshot_date rows_added rows_replaced",
        [(JAN, 2, 2)],
    ),
    "history_rebuild_drift": ("true", "row_id property_id", [(11, "b")]),
    "rows_behind_watermark": ("true", "row_id day_missing", [(10, True)]),
    "snapshot_consistency": (
        "true",
        "property_id conflicts n_rows",
        [("b", "price", 2)],
    ),
    "district_rule_usage": (
        "true",
        "keyword matched_rows won_rows won_properties",
        [("old", 1, 1, 1), ("quay", 2, 1, 1)],
    ),
    "daily_load_volume": (
        "date_day IN ('2025-01-01', '2025-01-03', '2025-01-21')",
        "n_rows properties late_rows usual_properties status",
        [(0, 0, 0, 1, "missing"), (1, 1, 1, 0, "ok"), (3, 2, 0, None, "ok")],
    ),
    "raw_column_profile": (
        "column_name = 'address'",
        "load_month n_rows null_rows distinct_values max_length",
        [(MAR, 3, 1, 2, 10)],
    ),
    "source_reconciliation": (
        "true",
        "outcome price history_price",
        [("different", 7, 200), ("same", 200, 200), ("unmatched", 200, None)],
    ),
}


@pytest.fixture(scope="module")
def story_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("story"), **TABLES)


def assert_rows(df, columns, expected):
    actual = sorted(map(tuple, df.selectExpr(*columns.split()).collect()))
    assert actual == [pytest.approx(row) for row in expected]


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_query_matches_hand_computed_result(spark, story_dir, name):
    condition, columns, expected = EXPECTED_RESULTS[name]
    assert_rows(
        discover_queries()[name](spark, story_dir).filter(condition), columns, expected
    )


def test_point_in_time_includes_late_arriving_rows(spark, story_dir):
    as_of_df = discover_queries()["point_in_time"](spark, story_dir, date(2025, 1, 31))
    assert_rows(as_of_df, "listing_status price", [("FOR_SALE", 200), ("PENDING", 80)])


def test_three_properties_in_one_grid_cell_form_hotspot(spark, story_dir, scratch):
    hotspots_df = places.find_listing_hotspots(
        read_history(spark, story_dir), scratch, dense_from=3
    )
    assert_rows(
        hotspots_df, "cell_row cell_col hotspot_properties", [(3600, -11501, 3)]
    )


def test_only_prices_outside_iqr_fences_are_outliers(spark):
    asking_prices = [30, 40, 100, 100, 110, 110, 110, 120, 120, 180, 190]
    listings = [
        make_history_row(n, str(n), "01-01", "FOR_SALE", price)
        for n, price in enumerate(asking_prices)
    ]
    outliers_df = prices.price_outliers(make_df(spark, "listing_history", listings))
    assert_rows(
        outliers_df,
        "price_per_sqft q1 q3 side",
        [(3, 10, 12, "low"), (19, 10, 12, "high")],
    )
