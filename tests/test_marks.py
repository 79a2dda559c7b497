"""Tests that high-water marks are exact and written rows are re-read only when necessary."""

from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, substring_index, unix_micros

from lotline.plans.facts import get_fact_table, merge_facts
from lotline.plans.history import get_history_table, merge_history
from lotline.session import create_small_df
from lotline.sources import table as table_module
from lotline.sources.table import SEGMENT, Table
from tests.support.helpers import crash, collect_row_counts, collect_sorted_values
from tests.support.tables import at, make_df, make_snapshot

JANUARY = date(2025, 1, 5)
FEBRUARY = date(2025, 2, 5)
MARCH = date(2025, 3, 5)
SCHEMA = "key string, day date, value int"
ROWS = [("a", JANUARY, 7), ("a", JANUARY, 7), ("b", FEBRUARY, None), (None, None, 4)]
SNAPSHOTS = [
    *[make_snapshot(1, "a", "2025-01-01")] * 2,
    make_snapshot(2, None, "2025-01-02"),
    make_snapshot(3, "b", None, ingested_time=at("2025-01-01T06:00")),
]


@pytest.fixture(autouse=True)
def every_input_counts_as_large(monkeypatch):
    monkeypatch.setattr(table_module, "CHECK_ORDER_FROM_BYTES", 0)


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path), "day", marked=["value"])


def assert_exact_watermarks(table, column, to_watermark=col):
    by_period = table.read_with_segments().groupBy(substring_index(SEGMENT, ".", 1))
    expected_df = (
        by_period.agg(F.max(to_watermark(column))).toDF("period", "most").dropna()
    )
    assert table.greatest_by_period(column) == dict(expected_df.collect())


@pytest.mark.parametrize("rows, mark", [(ROWS, 7), ([], None)])
def test_overwrite_from_scan_does_not_reread_staged_rows(
    spark, table, monkeypatch, rows, mark
):
    input_df = create_small_df(spark, rows, SCHEMA)
    monkeypatch.setattr(table, "_read_staged", crash)
    table.overwrite(input_df, from_scan=True)
    assert collect_row_counts(table.read()) == collect_row_counts(input_df)
    assert table.high_water_mark("value") == mark
    assert_exact_watermarks(table, "value")


def test_upsert_from_scan_includes_retained_rows_in_watermarks(spark, table):
    table.overwrite(create_small_df(spark, ROWS, SCHEMA))
    delta_df = create_small_df(
        spark, [("c", JANUARY, 1), ("d", MARCH, 2), (None, None, 3)], SCHEMA
    )
    table.upsert(delta_df, ["key"], from_scan=True)
    assert table.high_water_mark("value") == 7
    assert_exact_watermarks(table, "value")


@pytest.mark.parametrize(
    "value", ["unix_micros(now())", "reflect('java.lang.System', 'nanoTime')"]
)
def test_watermarks_match_stored_values_for_nondeterministic_columns(
    spark, table, value
):
    df = create_small_df(spark, ROWS, SCHEMA).withColumn(
        "value", expr(value).cast("bigint")
    )
    table.overwrite(df, from_scan=True)
    assert_exact_watermarks(table, "value")


def test_merge_facts_reuses_history_sort_order_and_watermarks(
    spark, tmp_path, monkeypatch
):
    history = get_history_table(spark, str(tmp_path / "history"))
    fact = get_fact_table(spark, str(tmp_path / "fact"))
    history.overwrite(make_df(spark, "listing_history", SNAPSHOTS))
    monkeypatch.setattr(fact, "_lies_in_order", crash)
    with monkeypatch.context() as patch:
        patch.setattr(fact, "_read_staged", crash)
        merge_facts(fact, history)
    assert_exact_watermarks(fact, "digested_time", unix_micros)

    late_snapshot = make_snapshot(4, "c", "2025-01-01", ingested_time=at("2025-01-04"))
    merge_history(
        history,
        make_df(
            spark,
            "listing_history",
            [late_snapshot, make_snapshot(5, "a", "2025-01-03")],
        ),
    )
    merge_facts(fact, history)
    assert collect_sorted_values(fact.read(), "row_id") == [1, 1, 2, 3, 4, 5]
    assert_exact_watermarks(fact, "digested_time", unix_micros)


@pytest.mark.parametrize(
    "grain, oddity",
    [
        ("month", {}),
        ("day", {"property_sk": "taken over"}),
        ("day", {"ingested_time": None}),
    ],
)
def test_merge_facts_computes_watermarks_unavailable_from_history(
    spark, tmp_path, grain, oddity
):
    history = get_history_table(spark, str(tmp_path / "history"), grain)
    fact = get_fact_table(spark, str(tmp_path / "fact"))
    rows = [*SNAPSHOTS, make_snapshot(4, "c", "2025-01-09", **oddity)]
    history.overwrite(make_df(spark, "listing_history", rows))
    merge_facts(fact, history)
    assert collect_sorted_values(fact.read(), "row_id") == [1, 1, 2, 3, 4]
    assert_exact_watermarks(fact, "digested_time", unix_micros)
