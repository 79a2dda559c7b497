"""Quick-sale prediction using logistic regression on each listing's first snapshot."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, datediff, lit, log

from lotline.analytics.lifecycle import get_first_listings
from lotline.learning.features import clip, to_numeric_vector, drop_training_summary
from lotline.plans.snapshots import last_snapshot_date
from lotline.schemas import FLAGS, PROPERTY_DAY

_RIDGE_PENALTY = 0.02
_TOLERANCE = 1e-4


def build_listing_outcomes(history: DataFrame, within_days: int = 45) -> DataFrame:
    """Build ``features`` and ``found_buyer`` for first listings old enough to be labelled."""
    age_days = datediff(last_snapshot_date(history), "snapshot_date")
    found_buyer = coalesce(col("days_to_deal") <= within_days, lit(False))
    return (
        get_first_listings(history)
        .filter(age_days >= within_days)
        .select(
            *PROPERTY_DAY,
            found_buyer.alias("found_buyer"),
            _build_feature_vector().alias("features")
        )
    )


def fit_quick_sale_model(outcomes: DataFrame) -> LogisticRegressionModel | None:
    """Fit the model on listing outcomes, or return ``None`` if the input is empty."""
    if outcomes.isEmpty():
        return None
    train_df = outcomes.withColumn("label", col("found_buyer").cast("double"))
    regression = LogisticRegression(
        family="binomial", regParam=_RIDGE_PENALTY, tol=_TOLERANCE
    )
    return drop_training_summary(regression.fit(train_df))


def predict_quick_sales(
    model: LogisticRegressionModel | None, listings: DataFrame
) -> DataFrame:
    """Add the predicted ``probability`` of a quick sale, which is null without a model."""
    if model is None:
        return listings.withColumn("probability", lit(None).cast("double"))
    positive_prob = vector_to_array(col("probability"))[1]
    return model.transform(listings).select(
        *listings.columns, positive_prob.alias("probability")
    )


def _build_feature_vector() -> Column:
    """Build the feature vector from the price premium over the estimate and the listing flags.

    Price level and days listed are excluded because they add noise on small training sets.
    """
    premium_over_estimate = log("price") - log("value_estimate")
    return to_numeric_vector(clip(premium_over_estimate, -0.3, 0.3), *map(col, FLAGS))
