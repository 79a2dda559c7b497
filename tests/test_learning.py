"""Tests for the ML models on time-based holdout sets and edge-case inputs."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from lotline.learning import price_index, pricing, queries, quick_sale
from lotline.sources.inputs import read_history
from lotline.specs import load_sql_specs
from tests.support.compare import assert_matches_sql, run_sql
from tests.support.helpers import collect_row_counts, collect_sorted_values
from tests.support.tables import make_snapshot, write_tables

SPECS = load_sql_specs()
PRICED_HOMES_SQL = f"""
    FROM ({SPECS["latest_rows"]})
    WHERE listing_status IN ('FOR_SALE', 'PENDING', 'SOLD') AND price > 0 AND living_area > 0
"""


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def make_home(row_id, day, **overrides):
    defaults = {
        "listing_status": "FOR_SALE",
        "price": 100,
        "living_area": 10,
        "bedrooms": 1,
        "bathrooms": 1,
    }
    return make_snapshot(row_id, f"p{row_id}", day, **defaults | overrides)


def test_price_model_outperforms_median_baseline(spark, sample_dir):
    predictions_pdf = (
        queries.price_model(spark, sample_dir).toPandas().astype({"price": float})
    )
    training_prices = run_sql(
        f"SELECT price::DOUBLE {PRICED_HOMES_SQL} AND snapshot_date < '2025-01-01'",
        sample_dir,
    )

    def median_relative_error(predicted):
        return np.median(abs(predicted / predictions_pdf.price - 1))

    assert median_relative_error(
        predictions_pdf.predicted_price
    ) <= 0.6 * median_relative_error(np.median(training_prices[0]))


def test_price_model_fits_expensive_district_and_ignores_outliers(spark, tmp_path):
    district_prices = [
        *[("Elm", 1000)] * 60,
        *[("Elm", 1)] * 3,
        *[("Quay", 20_000)] * 10,
    ]
    homes = [
        make_home(n, "2024-06-01", district=d, price=price)
        for n, (d, price) in enumerate(district_prices)
    ]
    homes += [
        make_home(100, "2025-01-01", district="Elm"),
        make_home(101, "2025-01-01", district="Quay"),
    ]
    predictions_df = queries.price_model(
        spark, write_tables(tmp_path, listing_history=homes)
    )
    assert collect_sorted_values(predictions_df, "predicted_price") == pytest.approx(
        [1000, 20_000], rel=0.05
    )


def test_every_holdout_home_has_finite_positive_predicted_price(spark, awkward_dir):
    predictions_df = queries.price_model(spark, awkward_dir)
    holdout_sql = f"SELECT property_id, price {PRICED_HOMES_SQL} AND snapshot_date >= '2025-01-01'"
    assert_matches_sql(predictions_df.drop("predicted_price"), holdout_sql, awkward_dir)
    assert all(0 < row.predicted_price < math.inf for row in predictions_df.collect())


def test_price_prediction_does_not_require_price_or_estimate_columns(
    spark, awkward_dir
):
    homes_df = pricing.get_priced_homes(read_history(spark, awkward_dir))
    features_df = homes_df.drop(
        "price", "price_change", "value_estimate", "rent_estimate"
    )
    assert (
        pricing.predict_prices(pricing.fit_price_model(homes_df), features_df)
        .first()
        .predicted_price
        > 0
    )


def test_quick_sale_model_meets_minimum_auc(spark, sample_dir):
    predictions_pdf = queries.quick_sale_model(spark, sample_dir).toPandas()
    positive_scores, negative_scores = (
        predictions_pdf.probability[predictions_pdf.found_buyer == outcome].to_numpy()
        for outcome in (True, False)
    )
    roc_auc = np.mean(np.sign(positive_scores[:, None] - negative_scores) + 1) / 2
    assert roc_auc >= 0.6


def test_every_holdout_listing_has_label_and_probability(spark, data_dir):
    predictions_df = queries.quick_sale_model(spark, data_dir)
    labels_sql = f"""
        SELECT property_id,
            coalesce(least(list_min(pending_ages), list_min(sold_ages)) <= 45, false) AS found_buyer
        FROM ({SPECS["listing_starts"]})
        WHERE snapshot_date >= '2024-11-01'
            AND snapshot_date <= (SELECT max(snapshot_date) - 45 FROM listing_history)
    """
    assert_matches_sql(predictions_df.drop("probability"), labels_sql, data_dir)
    assert all(0 <= row.probability <= 1 for row in predictions_df.collect())


@pytest.mark.parametrize("outcome", [True, False])
def test_quick_sale_model_handles_single_class_training_data(
    spark, awkward_dir, outcome
):
    listings_df = quick_sale.build_listing_outcomes(read_history(spark, awkward_dir))
    model = quick_sale.fit_quick_sale_model(
        listings_df.withColumn("found_buyer", lit(outcome))
    )
    assert (
        quick_sale.predict_quick_sales(model, listings_df).first().probability
        == outcome
    )


def test_district_model_meets_minimum_accuracy(spark, sample_dir):
    predictions_df = queries.district_from_coordinates(spark, sample_dir)
    holdout_sql = f"""
        SELECT property_id, district FROM ({SPECS["located_homes"]})
        WHERE district IS NOT NULL AND snapshot_date >= '2025-01-01'
    """
    assert_matches_sql(
        predictions_df.drop("predicted_district"), holdout_sql, sample_dir
    )
    assert (
        np.mean(
            [row.district == row.predicted_district for row in predictions_df.collect()]
        )
        >= 0.75
    )


def test_isolated_home_is_assigned_known_district(spark, tmp_path):
    homes = [
        make_home(1, "2024-06-01", district="Elm", latitude=40, longitude=100),
        make_home(2, "2025-02-01", district="Pole", latitude=-90, longitude=-180),
    ]
    predictions_df = queries.district_from_coordinates(
        spark, write_tables(tmp_path, listing_history=homes)
    )
    assert collect_row_counts(predictions_df) == Counter([("p2", "Pole", "Elm")])


@pytest.mark.parametrize(
    "query",
    [queries.price_model, queries.quick_sale_model, queries.district_from_coordinates],
)
@pytest.mark.parametrize("earlier_homes", [0, 1])
def test_predictions_are_null_only_without_training_examples(
    spark, tmp_path, query, earlier_homes
):
    days = ["2025-01-01", *["2024-01-01"] * earlier_homes]
    homes = [
        make_home(n, day, district="Elm", latitude=1, longitude=1)
        for n, day in enumerate(days)
    ]
    data_dir = write_tables(
        tmp_path, listing_history=[*homes, make_snapshot(9, None, "2025-06-01")]
    )
    ((property_id, _, prediction),) = query(spark, data_dir).collect()
    assert property_id == "p0" and (prediction is None) == (earlier_homes == 0)


def test_segment_inertia_does_not_exceed_price_band_baseline(spark, data_dir):
    homes_pdf = run_sql(
        "SELECT property_id, ln(price), ln(living_area), bedrooms, bathrooms::DOUBLE "
        f"{PRICED_HOMES_SQL} AND bedrooms + bathrooms IS NOT NULL ORDER BY price, property_id",
        data_dir,
    ).to_pandas()
    segment_by_property = dict(queries.market_segments(spark, data_dir).collect())
    assert segment_by_property.keys() == set(homes_pdf.property_id)
    segments = homes_pdf.pop("property_id").map(segment_by_property).to_numpy()
    features = ((homes_pdf - homes_pdf.mean()) / homes_pdf.std(ddof=0)).to_numpy()

    def compute_squared_distances(labels):
        centroids = np.array(
            [features[labels == label].mean(axis=0) for label in range(8)]
        )
        return ((features[:, None] - centroids) ** 2).sum(axis=2)

    def compute_inertia(labels):
        return compute_squared_distances(labels)[np.arange(len(features)), labels].sum()

    assert set(segments) == set(range(8))
    assert (
        np.mean(compute_squared_distances(segments).argmin(axis=1) == segments) >= 0.95
    )
    assert compute_inertia(segments) <= compute_inertia(
        np.arange(len(features)) * 8 // len(features)
    )


@pytest.mark.parametrize("distinct_prices", [1, 3, 8, 9])
def test_identical_homes_share_segment_and_segment_count_is_maximal(
    spark, tmp_path, distinct_prices
):
    prices = [100] * 50 + [100, 10**15, *range(101, 108)][:distinct_prices]
    homes = [make_home(n, "2025-01-01", price=price) for n, price in enumerate(prices)]
    segment_by_property = dict(
        queries.market_segments(
            spark, write_tables(tmp_path, listing_history=homes)
        ).collect()
    )
    assert len({segment_by_property[f"p{n}"] for n in range(51)}) == 1
    assert len(set(segment_by_property.values())) == min(distinct_prices, 8)


def test_repeat_sales_match_sql_spec(spark, data_dir):
    pairs_df = price_index.repeat_sales(read_history(spark, data_dir))
    assert_matches_sql(pairs_df, SPECS["repeat_sales"], data_dir)


def test_price_index_matches_least_squares_fit(spark, data_dir):
    pairs_pdf = run_sql(SPECS["repeat_sales"], data_dir).to_pandas()
    quarters = sorted({*pairs_pdf.earlier, *pairs_pdf.later})
    design_matrix = np.array(
        [
            (pairs_pdf.later == q).astype(int) - (pairs_pdf.earlier == q)
            for q in quarters
        ]
    ).T
    log_levels = [0, *np.linalg.lstsq(design_matrix[:, 1:], pairs_pdf.log_ratio)[0]]

    index_pdf = (
        queries.repeat_sales_index(spark, data_dir).orderBy("quarter_start").toPandas()
    )
    assert index_pdf.quarter_start.tolist() == quarters
    assert index_pdf.pairs.tolist() == abs(design_matrix).sum(axis=0).tolist()
    assert index_pdf.price_index.to_numpy() == pytest.approx(100 * np.exp(log_levels))


def test_price_index_is_null_for_quarters_disconnected_from_base_quarter(
    spark, tmp_path
):
    sales = [
        ("a", "2023-01", 100),
        ("a", "2024-01", 200),
        ("b", "2023-04", 100),
        ("b", "2023-07", 90),
    ]
    history = []
    for property_id, month, price in sales:
        history.append(
            make_snapshot(
                len(history), property_id, f"{month}-01", listing_status="PENDING"
            )
        )
        history.append(
            make_snapshot(
                len(history),
                property_id,
                f"{month}-02",
                listing_status="SOLD",
                price=price,
            )
        )
    index_df = queries.repeat_sales_index(
        spark, write_tables(tmp_path, listing_history=history)
    )
    assert [row.price_index for row in sorted(index_df.collect())] == [
        100,
        None,
        None,
        pytest.approx(200),
    ]
