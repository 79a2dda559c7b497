"""Tests for the scans used to update and join the listing star's dimensions (synthetic data)."""

from datetime import date

import pytest

from lotline.operators import joins
from lotline.plans.dimensions import build_date_dimension
from lotline.plans.history import get_history_table
from lotline.plans.listing_star import ListingStarSchema
from lotline.session import setting
from tests.support.helpers import (
    get_physical_plan,
    recorded_writes,
    collect_row_counts,
    unreadable,
    collect_sorted_values,
)
from tests.support.tables import at, make_df, make_snapshot

SNAPSHOTS = [
    make_snapshot(1, "a", "2025-01-30", date_price_changed_at=at("2025-01-10")),
    make_snapshot(2, "a", "2025-02-02", date_price_changed_at=at("2024-12-24")),
    *[make_snapshot(3, "b", "2025-02-20", date_price_changed_at=at("2025-02-10"))] * 2,
    make_snapshot(4, "c", "2025-02-20", date_price_changed_at=at("2025-03-09")),
    make_snapshot(5, "b", "2025-03-02"),
    make_snapshot(6, None, "2025-02-02", date_price_changed_at=at("2023-01-01")),
    make_snapshot(7, "d", None, date_price_changed_at=at("2023-01-02")),
]


def create_history_table(spark, base_dir, grain="day"):
    history = get_history_table(spark, str(base_dir / "history"), grain)
    history.overwrite(make_df(spark, "listing_history", SNAPSHOTS))
    return history


@pytest.mark.parametrize("grain", ["day", "month"])
def test_calendar_update_scans_only_price_changes_outside_date_range(
    spark, tmp_path, grain
):
    history = create_history_table(spark, tmp_path, grain)
    star = ListingStarSchema(spark, str(tmp_path / "gold"), "XN", grain)
    date_range = collect_sorted_values(build_date_dimension(history.read()), "date_day")

    def update_and_collect_dates():
        with recorded_writes() as writes:
            star.update(history, build_date_dimension(history.read()))
        (written_df,) = (
            df for path, df in writes.items() if path.startswith(star.calendar.path)
        )
        assert "LessThan(price_changed_on" in get_physical_plan(written_df)
        return collect_sorted_values(star.calendar.read(), "date_day")

    assert update_and_collect_dates() == [
        date(2024, 12, 24),
        date(2025, 1, 10),
        *date_range,
        date(2025, 3, 9),
    ]
    corrected = make_snapshot(
        8, "a", "2025-02-02", date_price_changed_at=at("2024-11-11")
    )
    history.upsert(make_df(spark, "listing_history", [corrected]), ["property_sk"])
    assert update_and_collect_dates() == [
        date(2024, 11, 11),
        date(2025, 1, 10),
        *date_range,
        date(2025, 3, 9),
    ]


def test_facts_are_scanned_for_hot_keys_only_for_shuffle_joins(
    spark, tmp_path, monkeypatch
):
    history = create_history_table(spark, tmp_path)
    star = ListingStarSchema(spark, str(tmp_path / "gold"), "XN")
    star.update(history, build_date_dimension(history.read()))
    monkeypatch.setattr(joins, "SMALL_INPUT_BYTES", 0)

    with unreadable(star.facts.path, "2025"):
        broadcast_df = star.described_facts()
    assert get_physical_plan(broadcast_df).count("BroadcastHashJoin") == 3
    broadcast_counts = collect_row_counts(broadcast_df)
    assert broadcast_counts.total() == 5
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        salted_df = star.described_facts()
        assert "_slice" in get_physical_plan(salted_df)
        assert collect_row_counts(salted_df) == broadcast_counts
