"""Configure a session's Python workers to process whole documents."""

from pyspark.sql import SparkSession

from lotline.workers import ship_library

_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def prepare_workers(spark: SparkSession) -> None:
    """Ship the library to the workers and limit their memory use, preserving existing settings.

    A worker uses several times the batch size in off-heap memory. Arrow's default allocator would
    retain that memory afterwards, whereas the system allocator releases it.
    """
    ship_library(spark)
    spark.sparkContext.environment.setdefault("ARROW_DEFAULT_MEMORY_POOL", "system")
    if spark.conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_CONF, "2m")
