"""Storage-independent merge logic for incremental loads. Key comparisons are null-safe."""

from collections.abc import Sequence
from datetime import UTC, datetime, timedelta
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct, unix_micros
from pyspark.sql.types import TimestampType

from lotline.operators.joins import lookup_join
from lotline.operators.ranking import first_per_key


def get_max_value(df: DataFrame, column: str) -> Any:
    """Return a column's maximum, or ``None`` if it has no values. Timestamps are timezone-aware."""
    if not isinstance(df.schema[column].dataType, TimestampType):
        return df.agg(F.max(column)).first()[0]
    micros = df.agg(unix_micros(F.max(column))).first()[0]
    epoch = datetime(1970, 1, 1, tzinfo=UTC)
    return None if micros is None else epoch + timedelta(microseconds=micros)


def get_matched_rows(
    target: DataFrame, delta: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the target rows whose key is in ``delta``, which a merge would replace."""
    return lookup_join(
        target, delta.select(*keys).distinct(), keys, "left_semi", nulls_match=True
    )


def get_unmatched_rows(
    target: DataFrame, delta: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the target rows whose key is not in ``delta``, which a merge would keep."""
    return lookup_join(
        target, delta.select(*keys).distinct(), keys, "left_anti", nulls_match=True
    )


def upsert_by_key(
    target: DataFrame,
    delta: DataFrame,
    keys: Sequence[str],
    deletes: DataFrame | None = None,
) -> DataFrame:
    """Drop the target rows whose key is in ``delta`` or ``deletes``, then append all of ``delta``.

    Either side may have duplicate keys. The result has the columns of both, with missing columns
    filled with null.
    """
    keys_to_drop = delta.select(*keys)
    if deletes is not None:
        keys_to_drop = keys_to_drop.unionByName(deletes.select(*keys))
    return get_unmatched_rows(target, keys_to_drop, keys).unionByName(
        delta, allowMissingColumns=True
    )


def get_new_rows(
    batch: DataFrame,
    target: DataFrame | None,
    key: Sequence[Column | str],
    order_by: Sequence[Column | str],
) -> DataFrame:
    """Return the first row by ``order_by`` for each key in ``batch`` that is not in ``target``.

    Both sides are reduced to one row per key before the shuffle, and the join reuses that
    partitioning.
    """
    # Unlike plain columns, struct fields are compared with null-safe equality.
    key_struct = struct(*key).alias("_key")
    new_rows = first_per_key(batch.select("*", key_struct), ["_key"], order_by)
    if target is not None:
        new_rows = new_rows.join(
            target.select(key_struct).distinct(), "_key", "left_anti"
        )
    return new_rows.drop("_key")


def difference(new: DataFrame, old: DataFrame) -> DataFrame:
    """Return the symmetric difference, with ``surplus`` 1 for added and -1 for removed rows."""
    signed_rows = new.withColumn("surplus", lit(1)).unionByName(
        old.withColumn("surplus", lit(-1))
    )
    return (
        signed_rows.groupBy(*new.columns)
        .agg(F.sum("surplus").alias("surplus"))
        .filter("surplus != 0")
    )
