"""End-to-end tests for the Warehouse class and the CLI, using synthetic listings."""

from collections import Counter
from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException

from lotline.analytics import queries as reports
from lotline.cli import main
from lotline.plans.dimensions import build_date_dimension
from lotline.plans.facts import get_latest_facts
from lotline.plans.history import get_latest_listings
from lotline.plans.listing_star import ListingStarSchema
from lotline.plans.warehouse import Warehouse
from lotline.quality.suite import Suite
from lotline.sources.deliveries import CsvFormat, SourceFile, sanitize_column_name
from lotline.sources.inputs import (
    read_history,
    read_landing,
    read_rules,
    read_rules_file,
)
from lotline.streaming.loading import start_warehouse_refresh
from lotline.streaming.summaries import LatestListings
from tests.support.compare import assert_same_rows
from tests.support.helpers import (
    SimulatedCrash,
    crash,
    list_data_files,
    collect_row_counts,
    unreadable,
    collect_sorted_values,
    write_csv,
)
from tests.support.tables import at, make_df, make_snapshot

HEADER = "property_id,extracted_at,price,listing_status,address"
MONDAY = at("2025-08-04T23:00")
TUESDAY = at("2025-08-05T23:00")
WEDNESDAY = at("2025-08-06T23:00")
VIEWS = ("silver.staged_listings", "silver.listing_latest", "gold.fact_latest")


@pytest.fixture
def rules_file(tmp_path):
    return write_csv(
        tmp_path / "rules.csv", "keyword,district,priority", "quay,The Quays,1"
    )


@pytest.fixture
def monday_file(tmp_path):
    return write_csv(
        tmp_path / "drops" / "monday.csv",
        HEADER,
        '1,2025-08-04T21:00:00Z,"450,000",FOR_SALE,"1 Quay Rd, Elm, ZK 00272"',
        '2,2025-08-04T21:00:00Z,300000,FOR_SALE,"2 Oak Ave, Elm, ZK 00272"',
    )


@pytest.fixture
def open_warehouse(spark, tmp_path):
    """Return a factory that reopens the warehouse as a later job would, with no quality checks."""
    return lambda **options: Warehouse(
        spark, str(tmp_path / "house"), checks=Suite(), **options
    )


@pytest.fixture
def warehouse(spark, open_warehouse, rules_file, monday_file):
    """Return a warehouse loaded with Monday's two listings."""
    seeded_warehouse = open_warehouse()
    seeded_warehouse.refresh(monday_file, MONDAY, read_rules_file(spark, rules_file))
    return seeded_warehouse


def test_refresh_recovers_from_crash_during_merge(
    spark, tmp_path, rules_file, monday_file, monkeypatch
):
    location = str(tmp_path / "warehouse")
    warehouse = Warehouse(spark, location)
    with pytest.raises(ValueError, match="district rules"):
        warehouse.refresh(monday_file, MONDAY)
    report = warehouse.refresh(monday_file, MONDAY, read_rules_file(spark, rules_file))
    assert (
        report.first_run
        and report.quality.passed
        and report.quality.results.count() == 23
    )

    correction_file = write_csv(
        tmp_path / "fix.csv",
        HEADER,
        '2,2025-08-04T21:00:00Z,310000,SOLD,"2 Oak Ave, Ash"',
    )
    tuesday_file = write_csv(
        tmp_path / "tuesday.csv",
        HEADER,
        "1,2025-08-05T21:00:00Z,440000,AUCTION,1 Quay Rd",
    )
    source_files = [
        SourceFile(correction_file, 1, snapshot_date=MONDAY.date()),
        SourceFile(tuesday_file, 2),
    ]
    monkeypatch.setattr(warehouse.history, "_move_segments", crash)
    with pytest.raises(SimulatedCrash):
        warehouse.refresh(source_files, TUESDAY)

    restarted_warehouse = Warehouse(spark, location)
    report = restarted_warehouse.refresh(source_files, TUESDAY)
    assert not report.first_run
    assert [audit.rows_inserted for audit in report.files] == [0, 0]
    assert (
        report.quality.summary() == "accepted_values of staged_listings(listing_status)"
    )
    current_df = restarted_warehouse.current_listings()
    assert collect_row_counts(
        current_df, "property_id", "price", "district", "fact_rows"
    ) == Counter(
        [("1", Decimal(440000), "The Quays", 2), ("2", Decimal(310000), "Ash", 1)]
    )
    assert [
        spark.table(restarted_warehouse.sql_name(view)).count() for view in VIEWS
    ] == [4, 2, 2]


def test_cli_runs_refresh_check_backfill_and_query(
    spark, tmp_path, rules_file, monday_file, capsys
):
    location = str(tmp_path / "warehouse")
    output = str(tmp_path / "report")
    first_run_args = ["--rules", rules_file, "--clock", "2025-08-04T23:00"]
    assert main(["refresh", location, monday_file, *first_run_args]) == 0
    assert main(["check", location, "--clock", "2025-08-07T23:00"]) == 0
    assert "freshness of raw_listings(ingested_time): warn" in capsys.readouterr().out
    assert main(["check", location, "--clock", "2025-08-09"]) == 1
    lenient_freshness = "freshness.ingested_time = { warn_after = { days = 9 }, error_after = { days = 9 } }"
    for check, exit_code in [
        ('unique = ["price"]', 0),
        ('unique = ["listing_status"]', 1),
    ]:
        checks_file = write_csv(
            tmp_path / "checks.toml", "[listing_history]", check, lenient_freshness
        )
        assert (
            main(["check", location, "--clock", "2025-08-09", "--checks", checks_file])
            == exit_code
        )

    # A load timestamped before the history's high-water mark is not merged until it is backfilled.
    sunday_file = write_csv(
        tmp_path / "sunday.csv", "listingId,extracted_at,price", "3,2025-08-03,5"
    )
    rename_args = ["--rename", "listingId=property_id"]
    assert (
        main(["refresh", location, sunday_file, "--clock", "2025-08-03", *rename_args])
        == 0
    )
    warehouse = Warehouse(spark, location)
    assert warehouse.fact.read().count() == 2
    date_range = ["2025-08-03", "2025-08-03"]
    assert (
        main(["backfill", location, *date_range, "--default-district", "Unknown"]) == 0
    )
    assert warehouse.fact.read().count() == 3
    assert collect_row_counts(warehouse.dim_date.read(), "date_day") == Counter(
        [(date(2025, 8, 3),), (MONDAY.date(),)]
    )

    assert main(["query", "market_activity", location, "--output", output]) == 0
    assert collect_row_counts(
        spark.read.parquet(output), "district", "listings"
    ) == Counter([("The Quays", 1), ("Elm", 1), ("Unknown", 1)])


def test_backfill_merges_pending_rows_before_advancing_high_water_mark(
    warehouse, tmp_path
):
    warehouse.landing.load(
        write_csv(tmp_path / "tuesday.csv", HEADER, "3,t,5"), TUESDAY
    )
    warehouse.landing.load(
        write_csv(tmp_path / "wednesday.csv", HEADER, "4,t,5"), WEDNESDAY
    )

    warehouse.backfill(WEDNESDAY.date(), WEDNESDAY.date())
    assert collect_sorted_values(warehouse.fact.read(), "property_id") == [
        "1",
        "2",
        "3",
        "4",
    ]


def test_watch_does_not_reuse_row_ids_after_purge(warehouse, tmp_path):
    landing_table = warehouse.landing.listings
    landing_table.overwrite(landing_table.read().limit(0))
    write_csv(tmp_path / "inbox" / "a.csv", HEADER, "3,t,5", "4,t,5")
    assert main(["watch", str(tmp_path / "house"), str(tmp_path / "inbox")]) == 0
    warehouse.backfill(MONDAY.date(), date.max, merge_waiting=False)
    assert collect_sorted_values(warehouse.history.read(), "property_id") == [
        "1",
        "2",
        "3",
        "4",
    ]


def test_incremental_refresh_reads_and_writes_only_affected_partition(
    spark, warehouse, tmp_path, monkeypatch
):
    warehouse.refresh(write_csv(tmp_path / "b.csv", HEADER, "1,2025-08-05,5"), TUESDAY)
    warehouse.landing.load(
        write_csv(tmp_path / "c.csv", HEADER, "1,2025-08-06,6"), WEDNESDAY
    )
    landing_table = warehouse.landing.listings
    history = warehouse.history
    fact = warehouse.fact
    original_version = landing_table.version()
    original_files = list_data_files(history.path)

    # Skip the dimension writes, which rebuild from the full history by design.
    for dimension in (warehouse.dim_property, warehouse.dim_date):
        monkeypatch.setattr(dimension, "overwrite", lambda df: None)
    day = str(MONDAY.date())
    with unreadable(landing_table.path, day), unreadable(history.path, day), unreadable(
        fact.path, day
    ):
        warehouse.refresh([], WEDNESDAY)
    assert fact.read().count() == 4
    assert (
        landing_table.version() == original_version
        and original_files < list_data_files(history.path)
    )

    location = str(tmp_path / "house")
    assert len(reports.point_in_time(spark, location, TUESDAY.date()).inputFiles()) == 2
    diff_df = reports.snapshot_diff(
        spark, location, date(2025, 7, 1), date(2025, 8, 19)
    )
    assert ["2025-08-06" in path for path in diff_df.inputFiles()] == [True]


@pytest.mark.parametrize(
    "grain, odd_key_day", [("day", "2024-12-30"), ("month", "2025-04-02")]
)
def test_date_dimension_refresh_skips_intermediate_partitions(
    spark, open_warehouse, rules_file, monkeypatch, grain, odd_key_day
):
    rows = [
        make_snapshot(1, None, "2025-01-15"),
        *[make_snapshot(2, "a", "2025-02-10")] * 2,
        make_snapshot(3, "a", "2025-03-20"),
        make_snapshot(4, "b", None),
        make_snapshot(5, "c", odd_key_day, property_sk="taken over"),
    ]
    snapshots_df = make_df(spark, "listing_history", rows)
    imported_warehouse = open_warehouse(grain=grain)
    imported_warehouse.adopt(
        make_df(spark, "raw_listings", []),
        snapshots_df,
        read_rules_file(spark, rules_file),
    )
    monkeypatch.setattr(imported_warehouse.dim_property, "overwrite", lambda df: None)
    with unreadable(imported_warehouse.history.path, "2025-02"):
        imported_warehouse.refresh([], MONDAY)
    assert collect_row_counts(imported_warehouse.dim_date.read()) == collect_row_counts(
        build_date_dimension(snapshots_df)
    )


def test_published_views_match_dataframe_models(spark, open_warehouse, awkward_dir):
    imported_warehouse = open_warehouse(grain="month", default_district="it's \\ odd")
    imported_warehouse.adopt(
        *(read(spark, awkward_dir) for read in (read_landing, read_history, read_rules))
    )
    sql_names = imported_warehouse.publish()
    history_df = imported_warehouse.history.read()
    facts_df = imported_warehouse.fact.read()
    expected_dfs = (
        imported_warehouse.staged_listings(),
        get_latest_listings(history_df),
        get_latest_facts(facts_df),
    )
    for view, expected_df in zip(VIEWS, expected_dfs, strict=True):
        published_df = spark.newSession().table(sql_names[view])
        assert published_df.dtypes == expected_df.dtypes
        assert_same_rows(published_df.toArrow(), expected_df.toArrow())


def test_refresh_is_visible_to_other_sessions_and_streaming_summary(
    spark, warehouse, tmp_path
):
    reader_session = spark.newSession()
    summary = LatestListings(spark, str(tmp_path / "live"))

    def update_summary_and_get_view_prices():
        summary.follow(warehouse).awaitTermination()
        return [
            collect_sorted_values(
                reader_session.table(warehouse.sql_name(view)), "price"
            )
            for view in VIEWS
        ]

    assert update_summary_and_get_view_prices() == [[300000, 450000]] * 3
    for price, load_time in [(5, at("2025-08-04T23:30")), (6, TUESDAY)]:
        warehouse.refresh(
            write_csv(tmp_path / f"{price}.csv", HEADER, f"1,t,{price}"), load_time
        )
    assert update_summary_and_get_view_prices() == [
        [5, 6, 300000, 450000],
        [6, 300000],
        [6, 300000],
    ]
    assert collect_row_counts(summary.table.read(), "property_id", "n_rows") == Counter(
        [("1", 3), ("2", 1)]
    )


def test_withdrawn_load_is_rolled_back_and_not_reapplied(
    warehouse, tmp_path, monkeypatch
):
    bad_load_time = at("2025-08-04T23:30")
    warehouse.refresh(
        write_csv(tmp_path / "bad.csv", HEADER, "1,t,5", "3,t,5"), bad_load_time
    )
    assert collect_sorted_values(warehouse.wide_facts(), "price") == [5, 5, 300000]
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(warehouse.history, "upsert", crash)
        warehouse.withdraw(bad_load_time, TUESDAY)

    warehouse.withdraw(bad_load_time, TUESDAY)
    assert collect_sorted_values(warehouse.dim_property.read(), "district") == [
        "Elm",
        "The Quays",
    ]
    assert collect_sorted_values(warehouse.fact.read(), "price") == [300000, 450000]
    warehouse.refresh([], TUESDAY)
    warehouse.backfill(MONDAY.date(), TUESDAY.date())
    assert collect_sorted_values(warehouse.wide_facts(), "price") == [300000, 450000]
    assert warehouse.landing.listings.read().count() == 4


def test_incremental_star_schema_matches_full_rebuild(
    spark, warehouse, open_warehouse, tmp_path
):
    def assert_matches_rebuild(dir_name):
        rebuilt_star = ListingStarSchema(spark, str(tmp_path / dir_name), "XN")
        incremental_star = open_warehouse().star
        rebuilt_star.update(warehouse.history, warehouse.dim_date.read())
        for actual, expected in zip(
            incremental_star.tables().values(),
            rebuilt_star.tables().values(),
            strict=True,
        ):
            assert collect_row_counts(actual.read()) == collect_row_counts(
                expected.read()
            )

    open_warehouse(country="XN").refresh([], MONDAY)
    late_file = write_csv(
        tmp_path / "late.csv", f"{HEADER},date_price_changed", '1,t,5,,"9 Ash, Oak",0'
    )
    report = open_warehouse().refresh(
        [SourceFile(late_file, 1, snapshot_date=date(2025, 6, 29))], TUESDAY
    )
    assert collect_sorted_values(report.quality.results, "status") == ["pass"] * 4
    columns = "city version valid_to fiscal_year is_weekend change_fiscal_year".split()
    enriched_df = open_warehouse().star.described_facts().filter("property_id = '1'")
    assert collect_row_counts(enriched_df, *columns) == Counter(
        [
            ("Oak", 1, MONDAY.date(), 2025, True, 1970),
            ("Elm", 2, None, 2026, False, None),
        ]
    )
    assert_matches_rebuild("after the refresh")
    open_warehouse().withdraw(TUESDAY, WEDNESDAY)
    assert_matches_rebuild("after the withdrawal")


def test_passthrough_column_persists_in_landing_and_history(
    spark, warehouse, open_warehouse, tmp_path
):
    csv_format = CsvFormat(keep_unknown=True)
    original_files = list_data_files(warehouse.history.path)
    for load_time, passthrough_columns in [(TUESDAY, ["City"]), (WEDNESDAY, [])]:
        path = write_csv(
            tmp_path / f"{load_time.day}",
            f"City,pool,{HEADER}",
            f"X,y,1,t,{load_time.day}",
        )
        open_warehouse(csv_format=csv_format, carry=passthrough_columns).refresh(
            path, load_time
        )
    history_df = spark.table(warehouse.sql_name("silver.listing_history"))
    assert collect_sorted_values(history_df, sanitize_column_name("City")) == [
        None,
        None,
        "X",
        "X",
    ]
    assert collect_sorted_values(warehouse.landing.listings.read(), "pool") == [
        None,
        None,
        "y",
        "y",
    ]
    assert "pool" not in history_df.columns and original_files < list_data_files(
        warehouse.history.path
    )


def test_streaming_refresh_updates_all_layers_after_crash(
    warehouse, tmp_path, monkeypatch
):
    def run_streaming_refresh(load_time):
        input_dir = str(tmp_path / "inbox")
        checkpoint = str(tmp_path / "checkpoint")
        start_warehouse_refresh(
            input_dir, warehouse, checkpoint, clock=lambda: load_time
        ).awaitTermination()

    write_csv(tmp_path / "inbox" / "older.csv", HEADER, "1,t,5", "3,t,5")
    run_streaming_refresh(at("2025-08-04T01:00"))
    write_csv(tmp_path / "inbox" / "newer.csv", HEADER, "2,t,6")
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(warehouse.history, "upsert", crash)
        run_streaming_refresh(at("2025-08-04T23:30"))
    run_streaming_refresh(TUESDAY)
    assert collect_row_counts(
        warehouse.current_listings(), "property_id", "price", "fact_rows"
    ) == Counter([("1", 450000, 1), ("2", 6, 1), ("3", 5, 1)])
    assert collect_row_counts(warehouse.landed_counts.read()) == Counter(
        [("1", 2), ("2", 2), ("3", 1)]
    )


def test_batch_updates_property_dimension_without_reading_old_partitions(
    warehouse, tmp_path, monkeypatch
):
    def load_batch_and_get_cities(file_name, load_time, *records):
        warehouse.landing.load(
            write_csv(tmp_path / file_name, HEADER, *records), load_time
        )
        warehouse.absorb_landed()
        return dict(
            warehouse.dim_property.read().select("property_id", "city").collect()
        )

    warehouse.absorb_landed()
    with monkeypatch.context() as patch, unreadable(
        warehouse.history.path, str(MONDAY.date())
    ):
        patch.setattr(warehouse.dim_date, "overwrite", lambda df: None)
        cities = load_batch_and_get_cities(
            "b.csv", TUESDAY, '1,t,5,,"9 Ash, Oak"', "3,t,5"
        )
    assert cities == {"1": "Oak", "2": "Elm", "3": None}

    warehouse.withdraw(TUESDAY, WEDNESDAY)
    assert load_batch_and_get_cities("c.csv", WEDNESDAY, '2,t,6,,"9 Ash, Fir"') == {
        "1": "Elm",
        "2": "Fir",
    }


def test_cli_distinguishes_usage_errors_from_failed_checks(spark, tmp_path, capsys):
    assert main(["check", str(tmp_path)]) == 2
    assert "has not been built" in capsys.readouterr().err


def test_cli_passes_parameters_to_query(spark, awkward_dir, tmp_path):
    command = ["query", "point_in_time", awkward_dir]
    output = str(tmp_path / "report")
    assert main([*command, "--set", "day=2024-02-28", "--output", output]) == 0
    assert set(collect_sorted_values(spark.read.parquet(output), "snapshot_date")) == {
        date(2024, 2, 28)
    }
    assert main([*command, "--set", "night=2024-02-28"]) == 2


def test_cli_lists_queries(capsys):
    assert main(["list"]) == 0
    assert "price_trend" in capsys.readouterr().out
