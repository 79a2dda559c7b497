"""Queries that fit each model on the listing history in a folder of input tables.

Predictive models train on rows dated before ``train_before`` and score the remaining rows as a
holdout set, so predictions can be compared with actual outcomes.
"""

from datetime import date

from pyspark.ml import Model
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lotline.learning import districts, price_index, pricing, quick_sale, segments
from lotline.sources.inputs import read_history
from lotline.sources.scratch import ScratchDir


def price_model(
    spark: SparkSession, data_dir: str, train_before: date = date(2025, 1, 1)
) -> DataFrame:
    """Compare each holdout listing's price with the one predicted from size, type and location."""
    scratch = ScratchDir(spark, "price-model")
    homes = pricing.get_priced_homes(read_history(spark, data_dir))
    examples = homes.select("property_id", "price", *pricing.INPUT_COLUMNS)
    train_df, test_df = _split_train_test(examples, train_before, scratch)
    model = _save_and_reload(pricing.fit_price_model(train_df), scratch)
    return pricing.predict_prices(model, test_df).select(
        "property_id", "price", "predicted_price"
    )


def quick_sale_model(
    spark: SparkSession, data_dir: str, train_before: date = date(2024, 11, 1)
) -> DataFrame:
    """Report whether each holdout listing found a buyer within 45 days, and the probability."""
    scratch = ScratchDir(spark, "quick-sale-model")
    outcomes = quick_sale.build_listing_outcomes(read_history(spark, data_dir))
    train_df, test_df = _split_train_test(outcomes, train_before, scratch)
    model = _save_and_reload(quick_sale.fit_quick_sale_model(train_df), scratch)
    predictions = quick_sale.predict_quick_sales(model, test_df)
    return predictions.select("property_id", "found_buyer", "probability")


def district_from_coordinates(
    spark: SparkSession, data_dir: str, train_before: date = date(2025, 1, 1)
) -> DataFrame:
    """Compare each holdout listing's district with the one predicted from its coordinates."""
    homes = districts.get_homes_with_districts(read_history(spark, data_dir))
    train_df, test_df = _split_train_test(
        homes, train_before, ScratchDir(spark, "district-model")
    )
    predictions = districts.predict_districts(
        districts.fit_district_map(train_df), test_df
    )
    return predictions.select("property_id", "district", "predicted_district")


def market_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each home to one of eight market segments by price, size and room counts."""
    return segments.assign_market_segments(
        read_history(spark, data_dir), ScratchDir(spark, "segments")
    )


def repeat_sales_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a quarterly price index from homes that sold more than once."""
    return price_index.compute_repeat_sales_index(read_history(spark, data_dir))


def _split_train_test(
    examples: DataFrame, day: date, scratch: ScratchDir
) -> tuple[DataFrame, DataFrame]:
    saved_df = scratch.save(examples)
    is_train = col("snapshot_date") < day
    return saved_df.filter(is_train), saved_df.filter(~is_train)


def _save_and_reload(model: Model | None, scratch: ScratchDir) -> Model | None:
    """Save and reload the model so that it matches what a separate scoring job would load."""
    if model is None:
        return None
    path = f"{scratch.path}/model"
    model.save(path)
    return type(model).load(path)
