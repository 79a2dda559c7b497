"""Test helpers for inspecting results, query plans and data files."""

import re
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

from pyspark.sql import DataFrame, DataFrameWriter


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


def crash(*_arguments: object, **_options: object) -> None:
    """Raise ``SimulatedCrash``. Patch this over a step to simulate the job being killed there."""
    raise SimulatedCrash


def collect_row_counts(df: DataFrame, *columns: str) -> Counter:
    """Collect rows into a ``Counter`` of tuples, optionally selecting only ``columns``."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def collect_sorted_values(df: DataFrame, column: str) -> list:
    """Collect a column's values in ascending order, nulls first."""
    return [row[0] for row in df.select(column).orderBy(column).collect()]


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def list_data_files(table_path: str | Path) -> set[str]:
    """Return a table's Parquet file paths, relative to its data directory."""
    data_dir = Path(table_path, "data")
    return {str(path.relative_to(data_dir)) for path in data_dir.rglob("*.parquet")}


@contextmanager
def unreadable(table_path: str | Path, *periods: str) -> Iterator[None]:
    """Temporarily corrupt the partition files for ``periods`` so any job that reads them fails."""
    data_dir = Path(table_path, "data")
    files = [
        file for period in periods for file in data_dir.glob(f"*={period}*/*.parquet")
    ]
    original_contents = {file: file.read_bytes() for file in files}
    assert original_contents
    for file, content in original_contents.items():
        file.write_bytes(bytes(len(content)))
    yield
    for file, content in original_contents.items():
        file.write_bytes(content)


def write_csv(path: Path, *lines: str, line_end: str = "\n") -> str:
    """Write lines to a file without newline translation and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(line + line_end for line in lines).encode())
    return str(path)


def get_shuffled_columns(df: DataFrame) -> set[str]:
    """Return the input column names of every shuffle exchange in the plan."""
    jvm = df.sparkSession._jvm
    plan = jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    return set(
        re.findall(r"(\w+)#", " ".join(re.findall(r"\) Exchange\nInput (.*)", plan)))
    )


@contextmanager
def recorded_writes() -> Iterator[dict[str, DataFrame]]:
    """Record the first DataFrame written to each Parquet path inside the ``with`` block."""
    writes = {}
    original_parquet = DataFrameWriter.parquet

    def record_write(
        writer: DataFrameWriter, path: str, *args: object, **kwargs: object
    ) -> None:
        writes.setdefault(path, writer._df)
        original_parquet(writer, path, *args, **kwargs)

    with patch.object(DataFrameWriter, "parquet", record_write):
        yield writes
