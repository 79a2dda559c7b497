"""Helpers for reading file streams and running ``foreachBatch`` queries."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery
from pyspark.sql.types import StructType

# By default, Spark ignores new files whose modification time is over a week behind the latest file.
_NO_AGE_LIMIT = "36500d"


def create_file_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Create a stream reader that picks up every new file regardless of age, oldest first."""
    reader = spark.readStream.option("maxFileAge", _NO_AGE_LIMIT)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files recursively from ``path`` using the given schema."""
    return (
        create_file_stream_reader(spark, files_per_batch)
        .schema(schema)
        .parquet(path, recursiveFileLookup=True)
    )


def start_foreach_batch(
    stream_df: DataFrame,
    apply_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start or resume a query. After a crash, the last batch is replayed to ``apply_batch``.

    ``every`` is the trigger interval, such as ``"5 minutes"``. If it is omitted, the query
    processes all available input and stops.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream_df.writeStream.foreachBatch(apply_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )
