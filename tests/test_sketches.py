"""Tests that sketch estimates stay within their documented error bounds."""

import math
from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql.functions import col, expr, lit, when

from lotline.analytics import queries, sketches
from tests.support.compare import run_sql


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def query_exact_values(statement, data_dir):
    """Run a SQL statement and return its last column as a dict keyed by the other columns."""
    rows = (tuple(row.values()) for row in run_sql(statement, data_dir).to_pylist())
    return {row[:-1]: row[-1] for row in rows}


def test_distinct_properties_at_every_grain(spark, data_dir):
    exact_counts = query_exact_values(
        """
        SELECT ['district_month', 'district', 'month', 'all'][grouping(district, month_start) + 1],
            district, month_start, count(DISTINCT property_id)
        FROM (SELECT *, date_trunc('month', snapshot_date)::DATE month_start FROM listing_history)
        WHERE property_id IS NOT NULL AND snapshot_date IS NOT NULL
        GROUP BY CUBE (district, month_start)
        """,
        data_dir,
    )
    estimates = {
        row[:3]: row.properties
        for row in queries.approx_distinct_properties(spark, data_dir).collect()
    }
    assert estimates == {
        group: pytest.approx(count, rel=0.05, abs=2)
        for group, count in exact_counts.items()
    }


def test_price_quantiles_are_observed_prices_within_rank_error(spark, data_dir):
    prices_by_group = query_exact_values(
        "SELECT district, listing_status, list(price ORDER BY price) "
        "FROM listing_history WHERE price > 0 GROUP BY ALL",
        data_dir,
    )
    estimates_df = queries.approx_price_quantiles(spark, data_dir)
    for district, status, n_rows, *quantiles in estimates_df.collect():
        prices = prices_by_group.pop((district, status))
        assert n_rows == len(prices) and quantiles == sorted(quantiles)
        for price, fraction in zip(quantiles, (0.1, 0.5, 0.9, 0.99), strict=True):
            assert price in prices
            assert bisect_left(prices, price) <= (fraction + 0.01) * n_rows + 1
            assert bisect_right(prices, price) >= (fraction - 0.01) * n_rows - 1
    assert not prices_by_group


def test_finds_all_frequent_listings(spark, data_dir):
    exact_counts = query_exact_values(
        "SELECT property_id, count(*) FROM listing_history WHERE property_id NOT NULL GROUP BY ALL",
        data_dir,
    )
    total = sum(exact_counts.values())
    frequent_df = queries.approx_frequent_listings(spark, data_dir)
    for property_id, estimate, total_rows in frequent_df.collect():
        count = exact_counts.pop((property_id,))
        assert total_rows == total and count >= 0.005 * total
        assert abs(estimate - count) <= math.ceil(0.002 * total)
    assert max(exact_counts.values()) < 0.01 * total


def test_estimates_stay_within_error_bounds_beyond_sketch_capacity(spark):
    n_rows, id_col = 400_000, col("id")
    history_df = spark.range(n_rows).select(
        when(id_col % 100 == 0, "hot")
        .otherwise(id_col.cast("string"))
        .alias("property_id"),
        expr("date'2025-01-01' + int(id % 60)").alias("snapshot_date"),
        lit("Elm").alias("district"),
        lit("SOLD").alias("listing_status"),
        (id_col + 1).cast("decimal(18,2)").alias("price"),
    )
    distinct_counts_df = sketches.estimate_distinct_properties(
        sketches.property_sketches(history_df)
    )
    overall_count = distinct_counts_df.filter("grain = 'all'").first().properties
    assert overall_count == pytest.approx(0.99 * n_rows, rel=0.05)
    p90 = sketches.estimate_price_quantiles(history_df).first().p90
    assert float(p90) == pytest.approx(0.9 * n_rows, abs=0.01 * n_rows)
    ((property_id, estimate, _),) = sketches.find_frequent_listings(
        history_df
    ).collect()
    assert (property_id, estimate) == (
        "hot",
        pytest.approx(0.01 * n_rows, abs=0.002 * n_rows),
    )


def test_distinct_counts_ignore_duplicates_and_row_order(spark):
    history_df = spark.range(240_000).selectExpr(
        "string(id) property_id",
        "add_months(date'2025-01-01', int(id % 2)) snapshot_date",
        "string(id div 2 % 2) district",
    )
    duplicated_df = history_df.union(history_df).repartition(5)
    original_counts, duplicated_counts = (
        {
            row[:3]: row[3]
            for row in sketches.estimate_distinct_properties(sketches_df).collect()
        }
        for sketches_df in map(sketches.property_sketches, [history_df, duplicated_df])
    )
    assert original_counts == duplicated_counts
    expected_by_grain = {
        "district_month": 60_000,
        "district": 120_000,
        "month": 120_000,
        "all": 240_000,
    }
    assert original_counts == {
        group: pytest.approx(expected_by_grain[group[0]], rel=0.05)
        for group in original_counts
    }
