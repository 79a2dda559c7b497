"""Helpers for clipping outliers, filling null features and making models serialisable."""

from pyspark.ml import Model
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import array, coalesce, lit, when


def clip(value: Column, lower: float, upper: float) -> Column:
    """Clip a value to a range to limit the influence of data entry errors. Nulls are preserved."""
    return (
        when(value < lower, lower)
        .when(value > upper, upper)
        .otherwise(value.cast("double"))
    )


def to_numeric_vector(*values: Column) -> Column:
    """Assemble the values into a vector, filling nulls with 0."""
    filled = (coalesce(value.cast("double"), lit(0.0)) for value in values)
    return array_to_vector(array(*filled))


def drop_training_summary(model: Model) -> Model:
    """Remove the training summary in place and return the model.

    The summary references the session, which cannot be serialised to executors once it has
    observed metrics.
    """
    model._java_obj.setSummary(SparkSession.active()._jvm.scala.Option.empty())
    return model
