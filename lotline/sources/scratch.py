"""Intermediate results, stored in the shared checkpoint directory to survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from itertools import count
from typing import Self

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if

from lotline.sources.files import Files

# Spark's default codec, Snappy, barely compresses hashes and numeric strings.
COMPRESSION = "zstd"

_cleanup_stack: ContextVar[ExitStack | None] = ContextVar("releasing", default=None)


def checkpoint_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a local session may go without the setting, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="lotline-"))
    return sc.getCheckpointDir()


@contextmanager
def releasing_scratch() -> Iterator[None]:
    """On exit, delete every ``ScratchDir`` that this thread created inside the ``with`` block."""
    with ExitStack() as stack:
        stack.callback(_cleanup_stack.reset, _cleanup_stack.set(stack))
        yield


class ScratchDir:
    """A unique scratch directory under the checkpoint root.

    When used as a context manager, it is deleted on exit. Otherwise it is retained, because a
    lazily evaluated DataFrame may still read from it.
    """

    def __init__(self, spark: SparkSession, label: str) -> None:
        self._spark = spark
        self._folder = Files(spark).new_folder(
            checkpoint_root(spark), f"lotline-{label}"
        )
        self._numbers = count()
        self.path = self._folder.path
        if (stack := _cleanup_stack.get()) is not None:
            stack.push(self)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._folder.remove()

    def save(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` and read it back, to truncate lineage and get accurate size stats."""
        output_path = f"{self.path}/{next(self._numbers)}"
        df.write.parquet(output_path, compression=COMPRESSION)
        return self._spark.read.schema(df.schema).parquet(output_path)

    def save_counting(
        self, df: DataFrame, where: Column | None = None
    ) -> tuple[DataFrame, int]:
        """Materialize ``df`` and, in the same pass, count all rows or those matching ``where``."""
        observation = Observation()
        count_expr = F.count("*") if where is None else count_if(where)
        saved_df = self.save(df.observe(observation, count_expr.alias("rows")))
        return saved_df, observation.get["rows"]
