"""Tests for streaming jobs with late-arriving data, restarts and replayed batches."""

import os
from collections import Counter
from datetime import date
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from lotline.plans.history import get_history_table
from lotline.plans.landing import LandingZone
from lotline.schemas import HISTORY_SCHEMA, LANDING_SCHEMA
from lotline.sources.files import Files
from lotline.streaming.loading import start_history_upsert, start_ingest
from lotline.streaming.runner import read_parquet_stream
from lotline.streaming.summaries import (
    DailyActivity,
    LatestListings,
    ListingSessions,
    PriceDropMonitor,
)
from tests.support.helpers import (
    SimulatedCrash,
    crash,
    collect_row_counts,
    unreadable,
    collect_sorted_values,
    write_csv,
)
from tests.support.tables import make_arrow_table, at, make_df, make_snapshot


def write_input_batch(input_dir, table_name, rows):
    input_dir.mkdir(exist_ok=True)
    pq.write_table(
        make_arrow_table(table_name, rows),
        input_dir / f"{len(list(input_dir.iterdir()))}.parquet",
    )


def make_scraped_snapshot(row_id, property_id, day, price=100, time="12:00"):
    values = {
        "extracted_at": at(f"{day}T{time}"),
        "price": price,
        "listing_status": "FOR_SALE",
    }
    return make_snapshot(row_id, property_id, day, **values)


@pytest.fixture
def follow(spark, tmp_path):
    """Return a function that streams rows into a summary, resuming from its checkpoint each time.

    With ``replay``, the first attempt fails after updating the table but before Spark commits
    the batch, so the batch is reprocessed on restart.
    """

    def run(summary_cls, *rows, replay=False):
        class CrashingSummary(summary_cls):
            def apply_batch(self, batch, batch_id):
                super().apply_batch(batch, batch_id)
                raise SimulatedCrash

        write_input_batch(tmp_path / "inbox", "listing_history", rows)
        stream_df = read_parquet_stream(spark, str(tmp_path / "inbox"), HISTORY_SCHEMA)
        path = str(tmp_path / "live")
        if replay:
            with pytest.raises(StreamingQueryException):
                CrashingSummary(spark, path).start(stream_df).awaitTermination()
        summary = summary_cls(spark, path)
        summary.start(stream_df).awaitTermination()
        return summary.table.read()

    return run


def test_late_snapshot_is_counted_without_replacing_newer_snapshot(follow):
    follow(
        LatestListings,
        make_scraped_snapshot(1, "a", "2025-03-01"),
        make_snapshot(2, "b", None),
        make_scraped_snapshot(3, None, "2025-03-01"),
    )
    latest_df = follow(
        LatestListings,
        make_scraped_snapshot(4, "a", "2024-01-01"),
        make_scraped_snapshot(5, "b", "2024-01-01"),
        replay=True,
    )
    assert collect_row_counts(latest_df, "property_id", "row_id", "n_rows") == Counter(
        [("a", 1, 2), ("b", 5, 2)]
    )


def test_price_drop_monitor_inserts_updates_and_deletes(follow):
    initial_rows = [
        make_scraped_snapshot(1, "a", "2025-01-01"),
        make_scraped_snapshot(2, "a", "2025-01-02", 95),
        make_scraped_snapshot(3, "b", "2025-02-02", 90),
    ]
    initial_rows += [
        make_scraped_snapshot(4, "c", "2025-02-01"),
        make_scraped_snapshot(5, "c", "2025-02-02", 90),
    ]
    assert collect_sorted_values(
        follow(PriceDropMonitor, *initial_rows), "property_id"
    ) == ["a", "c"]

    price_recovery = make_scraped_snapshot(6, "a", "2025-03-01", 96)
    late_peak = make_scraped_snapshot(7, "b", "2024-01-01")
    further_drop = make_scraped_snapshot(8, "c", "2025-03-01", 80)
    price_drops_df = follow(
        PriceDropMonitor, price_recovery, late_peak, further_drop, replay=True
    )
    assert collect_row_counts(price_drops_df, "property_id", "drop_amount") == Counter(
        [("b", Decimal(10)), ("c", Decimal(20))]
    )


def test_daily_activity_deduplicates_late_scrapes(follow):
    follow(
        DailyActivity,
        make_scraped_snapshot(1, "a", "2025-01-01", None),
        make_scraped_snapshot(2, "a", "2025-06-01"),
    )
    late_rows = [
        make_scraped_snapshot(3, "a", "2025-01-01", None),
        make_scraped_snapshot(4, "a", "2025-01-01", 7, "23:59:59"),
    ]
    activity_df = follow(DailyActivity, *late_rows, replay=True)
    assert collect_row_counts(
        activity_df, "scrape_day", "sightings", "min_price"
    ) == Counter(
        [(date(2025, 1, 1), 2, Decimal(7)), (date(2025, 6, 1), 1, Decimal(100))]
    )


def test_daily_activity_recovers_from_crash_between_table_writes(follow, monkeypatch):
    follow(DailyActivity, make_scraped_snapshot(1, "a", "2025-01-01"))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Files, "move_folders", crash)
        follow(DailyActivity, make_scraped_snapshot(2, "b", "2025-01-01"))
    assert collect_sorted_values(follow(DailyActivity), "sightings") == [2]


def test_late_row_merges_sessions_and_is_counted_once(follow):
    initial_sessions_df = follow(
        ListingSessions,
        make_scraped_snapshot(1, "a", "2025-01-10"),
        make_scraped_snapshot(2, "a", "2025-02-07"),
    )
    assert initial_sessions_df.count() == 2
    merged_sessions_df = follow(
        ListingSessions, make_scraped_snapshot(3, "a", "2025-01-24"), replay=True
    )
    assert merged_sessions_df.toArrow().to_pylist() == [
        {
            "property_id": "a",
            "first_seen": at("2025-01-10T12:00"),
            "last_seen": at("2025-02-07T12:00"),
            "n_rows": 3,
        }
    ]


@pytest.mark.parametrize(
    "kind", [LatestListings, PriceDropMonitor, DailyActivity, ListingSessions]
)
def test_small_batch_reads_only_affected_partitions(follow, tmp_path, kind):
    old_rows = [
        make_scraped_snapshot(1, "old", "2024-01-01"),
        make_scraped_snapshot(2, "old", "2024-01-02", 50),
    ]
    before_df = follow(
        kind,
        *old_rows,
        make_scraped_snapshot(3, "a", "2025-02-27"),
        make_scraped_snapshot(4, "a", "2025-02-28", 50),
    )
    count_before = before_df.count()
    with unreadable(tmp_path / "live" / "table", "2024"):
        after_df = follow(kind, make_scraped_snapshot(5, "a", "2025-03-01", 40))
    assert after_df.count() == count_before + (kind is DailyActivity)


def test_ingest_loads_new_files_regardless_of_column_order_or_mtime(spark, tmp_path):
    input_dir = tmp_path / "in box"
    landing = LandingZone(spark, str(tmp_path / "raw"))

    def run_ingest():
        checkpoint = str(tmp_path / "checkpoint")
        start_ingest(
            str(input_dir), landing, checkpoint, files_per_batch=1
        ).awaitTermination()

    write_csv(input_dir / "a.csv", "property_id,extracted_at,price,city", "1,t,5,first")
    run_ingest()
    write_csv(
        input_dir / "b.csv",
        "city,price,extracted_at,property_id",
        "again,5.0,t,1",
        "new,5,t,2",
    )
    os.utime(input_dir / "b.csv", (1, 1))
    write_csv(input_dir / "c.csv", "property_id,price", "3,5")
    run_ingest()
    assert collect_sorted_values(landing.listings.read(), "city") == ["first", "new"]
    assert collect_sorted_values(landing.quarantine.read(), "reason") == [
        "header lacks extracted_at"
    ]


def test_history_upsert_keeps_latest_load_per_key(spark, tmp_path):
    history = get_history_table(spark, str(tmp_path / "history"))
    rules_df = make_df(spark, "district_rules", [])
    checkpoint = str(tmp_path / "checkpoint")

    def make_landing_row(row_id, property_id, ingested_time):
        return {
            "row_id": row_id,
            "property_id": property_id,
            "snapshot_date": "20250101",
            "ingested_time": at(ingested_time),
        }

    for rows in (
        [
            make_landing_row(1, "a", "2025-01-02"),
            make_landing_row(2, None, "2025-01-02"),
        ],
        [
            make_landing_row(3, " a", "2025-01-01"),
            make_landing_row(4, "a", "2025-01-02"),
            make_landing_row(5, "", "2025-01-03"),
        ],
    ):
        write_input_batch(tmp_path / "inbox", "raw_listings", rows)
        stream_df = read_parquet_stream(spark, str(tmp_path / "inbox"), LANDING_SCHEMA)
        start_history_upsert(
            stream_df, rules_df, history, checkpoint
        ).awaitTermination()
    assert collect_sorted_values(history.read(), "row_id") == [1, 4, 5]
