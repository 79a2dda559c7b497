"""SparkSession setup and general Spark utilities."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def build_session(app_name: str = "lotline", master: str | None = None) -> SparkSession:
    """Get or create a SparkSession. Cluster sizing is left to ``spark-submit``.

    Results do not depend on the session time zone; UTC only makes displayed timestamps match
    stored ones. Streaming state grows with the number of properties, so it is kept on disk in
    RocksDB rather than on the heap.
    """
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.streaming.stateStore.providerClass", _ROCKSDB)
        .config("spark.ui.enabled", "false")
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a Spark SQL config, restoring the previous value on exit."""
    previous = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, previous)


def run_concurrently(spark: SparkSession, *jobs: Callable[[], object]) -> list:
    """Run independent Spark jobs concurrently, so none waits on another's straggler tasks.

    Return their results in order. If a job fails, its exception is raised after all jobs finish.
    """
    with ThreadPoolExecutor(len(jobs)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate a DataFrame's input size from plan statistics; very large if the size is unknown."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size()))


def is_deterministic(df: DataFrame) -> bool:
    """Return whether the plan is free of nondeterministic and current date/time expressions."""
    plan = df._jdf.queryExecution().analyzed()
    patterns = getattr(
        df.sparkSession._jvm, "org.apache.spark.sql.catalyst.trees.TreePattern"
    )
    return plan.deterministic() and not plan.containsPattern(patterns.CURRENT_LIKE())


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a small number of metadata rows.

    Passing the rows as an Arrow table produces a relation that has size statistics for join
    planning and can be read without a Python worker.
    """
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
