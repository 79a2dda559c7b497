"""Market segmentation: k-means clustering of homes by price, size and room counts."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, lit, log, stddev_pop, struct

from lotline.learning.pricing import get_priced_homes
from lotline.operators.columns import all_not_null
from lotline.sources.scratch import ScratchDir

_SEED = 7
_MAX_ITERATIONS = 50
# Fitting stops once no centroid moves more than this many standard deviations.
_CONVERGENCE_TOLERANCE = 0.02
# Initialisation can find too few centroids on small, skewed data, so retry with more steps.
_INIT_STEPS = (2, 8, 32)


def assign_market_segments(
    history: DataFrame, scratch: ScratchDir, n_segments: int = 8
) -> DataFrame:
    """Assign a zero-based segment to each priced home with non-null room counts.

    Log price, log living area, bedrooms and bathrooms are standardised to give them equal weight.
    """
    features = {
        "price": log("price"),
        "size": log("living_area"),
        "bedrooms": col("bedrooms").cast("double"),
        "bathrooms": col("bathrooms").cast("double"),
    }
    homes = get_priced_homes(history).filter(all_not_null("bedrooms", "bathrooms"))
    homes, n_homes = scratch.save_counting(
        homes.withColumns(features).select("property_id", *features)
    )
    if not n_homes:
        return homes.select("property_id", lit(0).alias("segment"))

    stats = homes.agg(
        *(struct(avg(name), stddev_pop(name)) for name in features)
    ).first()
    standardised = (
        (col(name) - mean) / stddev if stddev else lit(0.0)
        for name, (mean, stddev) in zip(features, stats, strict=True)
    )
    features_df = homes.select(
        "property_id", array_to_vector(array(*standardised)).alias("features")
    )
    return (
        _fit_kmeans(features_df, n_segments)
        .transform(features_df)
        .select("property_id", "segment")
    )


def _fit_kmeans(features_df: DataFrame, k: int) -> KMeansModel:
    kmeans = KMeans(
        k=k,
        seed=_SEED,
        maxIter=_MAX_ITERATIONS,
        tol=_CONVERGENCE_TOLERANCE,
        predictionCol="segment",
    )
    for init_steps in _INIT_STEPS:
        model = kmeans.setInitSteps(init_steps).fit(features_df)
        if all(model.summary.clusterSizes):
            break
    return model
