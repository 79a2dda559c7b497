"""A hedonic price model: ridge regression of log price on size, type, location and date."""

from datetime import date

from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, datediff, exp, isnull, lit, log

from lotline.learning.features import clip, to_numeric_vector, drop_training_summary
from lotline.plans.snapshots import has_status, latest_rows
from lotline.schemas import FOR_SALE, PENDING, SOLD

_CATEGORICAL_COLUMNS = ["property_type", "district", "city", "zip_code"]
_NUMERIC_COLUMNS = [
    "living_area",
    "normalized_lot_area_value",
    "bedrooms",
    "bathrooms",
    "snapshot_date",
]

# All columns used for prediction. Prices and published estimates are excluded.
INPUT_COLUMNS = (*_CATEGORICAL_COLUMNS, *_NUMERIC_COLUMNS)

# Feature hashing fixes the model size regardless of cardinality, and handles unseen locations.
_NUM_HASH_FEATURES = 1024
_RIDGE_PENALTY = 0.001
# For each reweighting iteration, the log-price residual at which a sample's weight is halved.
_RESIDUAL_SCALES = (0.6, 0.3)
_LOG_PRICE_RANGE = (-5.0, 37.0)
_TREND_ORIGIN = date(2020, 1, 1)


def get_priced_homes(history: DataFrame) -> DataFrame:
    """Return each home's latest row if for sale, pending or sold with a positive price and area."""
    has_price_and_area = (col("price") > 0) & (col("living_area") > 0)
    return latest_rows(history).filter(
        has_status(FOR_SALE, PENDING, SOLD) & has_price_and_area
    )


def fit_price_model(homes: DataFrame) -> LinearRegressionModel | None:
    """Fit the model on all priced homes, or return ``None`` if the input is empty.

    Iteratively reweighted least squares with Cauchy weights makes the fit robust to mistyped
    prices. Uniformly expensive markets are captured by the location features.
    """
    if homes.isEmpty():
        return None
    train_df = _with_features(homes).select("features", log("price").alias("label"))
    # Standardisation would amplify the rounding noise that weighting leaves in a constant feature.
    regression = LinearRegression(
        regParam=_RIDGE_PENALTY,
        standardization=False,
        solver="normal",
        weightCol="weight",
    )
    model = regression.fit(train_df.withColumn("weight", lit(1.0)))
    for scale in _RESIDUAL_SCALES:
        weight = 1 / (1 + ((col("label") - col("prediction")) / scale) ** 2)
        weighted_df = (
            drop_training_summary(model)
            .transform(train_df)
            .withColumn("weight", weight)
        )
        model = regression.fit(weighted_df.drop("prediction"))
    return drop_training_summary(model)


def predict_prices(model: LinearRegressionModel | None, homes: DataFrame) -> DataFrame:
    """Add ``predicted_price``, which is positive and finite, or null without a model."""
    if model is None:
        return homes.withColumn("predicted_price", lit(None).cast("double"))
    price = exp(clip(col("prediction"), *_LOG_PRICE_RANGE)).alias("predicted_price")
    return model.transform(_with_features(homes)).select(*homes.columns, price)


def _with_features(homes: DataFrame) -> DataFrame:
    size_features = (
        clip(log("living_area"), 4, 11),
        clip(log("normalized_lot_area_value"), 4, 16),
        clip(col("bedrooms"), 0, 12),
        clip(col("bathrooms"), 0, 12),
    )
    trend_years = datediff("snapshot_date", lit(_TREND_ORIGIN)) / 365.25
    numeric_features = to_numeric_vector(
        *size_features, *map(isnull, size_features), trend_years
    )
    hasher = FeatureHasher(
        numFeatures=_NUM_HASH_FEATURES,
        inputCols=_CATEGORICAL_COLUMNS,
        outputCol="hashed",
    )
    assembler = VectorAssembler(inputCols=["measures", "hashed"], outputCol="features")
    return assembler.transform(
        hasher.transform(homes.withColumn("measures", numeric_features))
    )
