"""Tests for incremental loads of the history, fact and location version tables."""

from datetime import date

import pytest

from lotline.plans.dimensions import build_date_dimension
from lotline.plans.facts import get_fact_table, merge_facts
from lotline.plans.history import (
    backfill_history,
    catch_up_history,
    get_history_table,
    merge_history,
    upsert_latest_loads,
)
from lotline.plans.listing_star import ListingStarSchema
from lotline.plans.versions import (
    build_location_versions,
    merge_location_versions,
    get_versions_table,
)
from tests.support.helpers import (
    SimulatedCrash,
    crash,
    list_data_files,
    recorded_writes,
    collect_row_counts,
    get_shuffled_columns,
    collect_sorted_values,
)
from tests.support.tables import at, make_df, make_property_day_key, make_snapshot


def make_loaded_snapshot(row_id, property_id, day, ingested_at, **values):
    return make_snapshot(
        row_id, property_id, day, ingested_time=at(ingested_at), **values
    )


@pytest.fixture
def rows(spark):
    return lambda *snapshots: make_df(spark, "listing_history", snapshots)


@pytest.fixture
def history(spark, tmp_path):
    return get_history_table(spark, str(tmp_path / "history"))


def collect_row_ids(table):
    return collect_sorted_values(table.read(), "row_id")


def test_merge_upserts_only_rows_after_watermark(history, rows):
    existing_rows = [
        make_snapshot(1, "a", "2025-01-01"),
        make_snapshot(2, "a", "2025-01-02"),
        make_snapshot(3, None, None),
    ]
    incoming_rows = [
        make_loaded_snapshot(4, "b", "2025-01-02", "2025-01-02T12:00"),
        make_loaded_snapshot(5, "a", "2025-01-01", "2025-01-09"),
        make_loaded_snapshot(6, "a", "2025-01-01", "2025-01-10"),
        make_loaded_snapshot(7, None, None, "2025-01-10"),
    ]
    merge_history(history, rows(*existing_rows))
    unchanged_files = {
        name for name in list_data_files(history.path) if "2025-01-02" in name
    }

    merge_history(history, rows(*incoming_rows))
    assert collect_row_ids(history) == [2, 5, 6, 7]
    files = list_data_files(history.path)
    assert unchanged_files < files

    merge_history(history, rows(*incoming_rows))
    assert list_data_files(history.path) == files
    merge_history(history, rows(*incoming_rows), full_refresh=True)
    assert collect_row_ids(history) == [4, 5, 6, 7]


def test_merge_matches_keys_across_date_partitions(history, rows):
    merge_history(
        history,
        rows(
            make_snapshot(
                1,
                "z",
                "2024-06-01",
                property_sk=make_property_day_key("a", date(2025, 1, 1)),
            )
        ),
    )
    merge_history(history, rows(make_snapshot(2, "a", "2025-01-01")))
    assert collect_row_ids(history) == [2]


def test_catch_up_merges_monthly_batches_and_resumes(history, rows):
    incoming_rows = [
        make_loaded_snapshot(1, "a", "2025-01-01", "2025-01-31T23:59:59"),
        make_loaded_snapshot(2, "a", "2025-01-01", "2025-02-01"),
        make_loaded_snapshot(3, "a", "2025-01-01", "2025-02-20"),
        make_loaded_snapshot(4, "b", "2025-01-01", "2025-04-01"),
    ]
    catch_up_history(history, rows(*incoming_rows[:3]))
    assert collect_row_ids(history) == [2, 3]
    catch_up_history(history, rows(*incoming_rows))
    assert collect_row_ids(history) == [2, 3, 4]
    catch_up_history(history, rows(incoming_rows[0]), full_refresh=True)
    assert collect_row_ids(history) == [1]


def test_upsert_keeps_latest_load_regardless_of_order_and_is_idempotent(history, rows):
    latest_df = rows(make_loaded_snapshot(2, "a", "2025-01-01", "2025-01-05"))
    tied_and_older_df = rows(
        make_loaded_snapshot(3, "a", "2025-01-01", "2025-01-05"),
        make_snapshot(1, "a", "2025-01-01"),
    )
    for batch_df in (latest_df, tied_and_older_df, latest_df):
        upsert_latest_loads(history, batch_df)
    assert collect_row_ids(history) == [2, 3]


def test_backfill_rewrites_only_partitions_in_date_range(history, rows):
    merge_history(
        history,
        rows(*(make_snapshot(day, "a", f"2025-01-0{day}") for day in (1, 2, 3, 9))),
    )
    out_of_range_files = {
        name
        for name in list_data_files(history.path)
        if "01-01" in name or "01-09" in name
    }
    incoming_df = rows(
        make_loaded_snapshot(11, "a", "2025-01-01", "2025-01-05"),
        make_loaded_snapshot(12, "a", "2025-01-02", "2025-01-05"),
        make_loaded_snapshot(13, "a", "2025-01-03", "2025-01-02"),
        make_loaded_snapshot(14, None, "2025-01-04", "2025-01-02"),
    )
    for _ in range(2):
        backfill_history(history, incoming_df, date(2025, 1, 2), date(2025, 1, 4))
        assert collect_row_ids(history) == [1, 3, 9, 12, 14]
    assert out_of_range_files < list_data_files(history.path)


def test_fact_merge_reprocesses_last_load_without_duplicating_null_keys(
    spark, tmp_path, rows
):
    fact_table = get_fact_table(spark, str(tmp_path))
    existing_rows = [make_snapshot(1, None, "2025-01-01"), make_snapshot(2, "a", None)]
    merge_facts(fact_table, rows())
    merge_facts(fact_table, rows(*existing_rows))
    merge_facts(
        fact_table,
        rows(
            *existing_rows,
            make_snapshot(3, "b", "2025-01-01"),
            make_snapshot(4, "b", "2024-12-31"),
        ),
    )
    assert collect_row_ids(fact_table) == [1, 2, 3]


def test_late_arriving_snapshots_split_merge_and_renumber_location_versions(
    spark, tmp_path, rows
):
    def make_row(row_id, property_id, day, city):
        return make_loaded_snapshot(
            row_id, property_id, f"2025-01-0{day}", f"2025-02-{row_id:02}", city=city
        )

    existing_rows = [
        *(
            make_row(1, "split", 2, "A"),
            make_row(2, "split", 5, "A"),
            make_row(3, "split", 7, None),
        ),
        *(
            make_row(4, "join", 2, "A"),
            make_row(5, "join", 3, "B"),
            make_row(6, "join", 6, "A"),
        ),
        make_row(7, "still", 1, "A"),
    ]
    late_rows = [
        make_row(8, "split", 4, "B"),
        make_row(9, "join", 3, "A"),
        make_row(10, "new", 4, "C"),
        make_row(11, "still", 9, "A"),
    ]
    versions = get_versions_table(spark, str(tmp_path), "day")
    versions.overwrite(build_location_versions(rows(*existing_rows)))
    unchanged_files = {
        name for name in list_data_files(versions.path) if "2025-01-01" in name
    }

    merge_location_versions(versions, rows(*existing_rows), rows(*late_rows))
    assert collect_row_counts(versions.read()) == collect_row_counts(
        build_location_versions(rows(*existing_rows, *late_rows))
    )
    assert collect_sorted_values(versions.read(), "property_id") == [
        "join",
        "new",
        *["split"] * 4,
        "still",
    ]
    files = list_data_files(versions.path)
    assert unchanged_files < files

    merge_location_versions(versions, rows(*existing_rows), rows(*late_rows))
    assert list_data_files(versions.path) == files


def test_listing_fact_ranking_avoids_shuffling_wide_columns_and_preserves_keys(
    spark, tmp_path, history, rows, monkeypatch
):
    input_df = rows(
        make_snapshot(1, "a", "2025-01-01", city="Elm"),
        make_snapshot(2, "a", "2025-01-02", state="Elm", property_sk="from elsewhere"),
        make_snapshot(3, "a", "2025-01-03", state="Elm", property_sk=None),
    )
    history.overwrite(input_df)
    star = ListingStarSchema(spark, str(tmp_path / "gold"), "XN")
    date_dim_df = build_date_dimension(input_df)
    with monkeypatch.context() as patch, recorded_writes() as writes, pytest.raises(
        SimulatedCrash
    ):
        patch.setattr(star.versions, "overwrite", crash)
        star.update(history, date_dim_df)
    assert not {"property_sk", "street_address"} & get_shuffled_columns(
        next(iter(writes.values()))
    )

    star.update(history, date_dim_df)
    expected_keys = [
        (make_property_day_key("a", date(2025, 1, 1)), 1),
        ("from elsewhere", 2),
        (None, 2),
    ]
    facts_df = star.described_facts()
    assert collect_row_counts(
        facts_df, "property_listing_id", "version"
    ) == dict.fromkeys(expected_keys, 1)
