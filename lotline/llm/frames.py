"""Column and DataFrame helpers that avoid name collisions with an input's other columns."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    shiftrightunsigned,
    transform,
    xxhash64,
)


def text_or_empty(text: Column | str = "text") -> Column:
    """Coalesce null text to an empty string."""
    return coalesce(text, lit(""))


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once per row.

    An expression referenced directly inside a higher-order function is re-evaluated per element.
    """
    return transform(array(value), func)[0]


def make_unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it no longer collides with an existing column."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Expand a struct's fields into top-level columns, replacing any with the same name."""
    temp_col = make_unique_column_name(df, "fields")
    with_struct = df.withColumn(temp_col, struct_col)
    field_names = with_struct.schema[temp_col].dataType.names
    return with_struct.withColumns(
        {name: col(temp_col)[name] for name in field_names}
    ).drop(temp_col)


def deterministic_uniform(*keys: Column | str) -> Column:
    """Hash the keys to a uniform value in [0, 1) that is stable across task retries."""
    return shiftrightunsigned(xxhash64(*keys), 11) / float(1 << 53)
