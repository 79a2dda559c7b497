"""Salted equi-joins for skewed keys, and null-safe joins."""

import math
from collections.abc import Sequence
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    create_map,
    explode,
    lit,
    pmod,
    sequence,
    try_element_at,
    xxhash64,
)

from lotline.session import estimate_input_bytes

# A single task can handle an input this small, even if all its rows share one key.
SMALL_INPUT_BYTES = 2 << 20

_MAX_HOT_KEYS = 256
_MAX_TRACKED_KEYS = 4096
_SALT_BUCKETS_PER_PARTITION = 4


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` with null-safe equality. Supports inner joins and all left join types."""
    return _join(left, right, keys, how, nulls_match=True)


def lookup_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    spread_by: Sequence[str] | None = None,
    nulls_match: bool = False,
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Join ``left``, whose keys may be heavily skewed, to ``right``, which has few rows per key.

    One pass over the left keys with a fixed-size sketch detects hot keys that would overload a
    shuffle partition. Their left rows are salted, and their right rows are replicated once per salt
    value. The salt is a hash of the ``spread_by`` columns (all by default), so it is deterministic
    across task retries. If ``left`` is expensive to compute, detection can use ``keys_like``
    instead: a cheaper DataFrame with a similar key distribution.

    The result is the same as for an unsalted join. Spark decides whether to broadcast ``right``
    based on its measured size.
    """
    key_source = left if keys_like is None else keys_like
    salt_counts = (
        compute_hot_key_salt_counts(key_source, keys)
        if estimate_input_bytes(left) > SMALL_INPUT_BYTES
        else {}
    )
    if not salt_counts:
        return _join(left, right, keys, how, nulls_match)

    # Cast to the left key types: equal values only hash the same if their types match.
    left_types = dict(left.dtypes)
    key_hash = xxhash64(*(col(key).try_cast(left_types[key]) for key in keys))
    salt_count_map = create_map(*map(lit, chain.from_iterable(salt_counts.items())))
    n_salts = try_element_at(salt_count_map, key_hash)
    salt = pmod(F.hash(*(spread_by or left.columns)), n_salts)
    all_salts = sequence(lit(0), coalesce(n_salts - 1, lit(0)))
    return _join(
        left.withColumn("_slice", coalesce(salt, lit(0))),
        right.withColumn("_slice", explode(all_salts)),
        [*keys, "_slice"],
        how,
        nulls_match,
    ).drop("_slice")


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the optimiser's size estimate is within the auto-broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()) <= threshold
    )


def compute_hot_key_salt_counts(df: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    """Map the hash of each key that would overload a shuffle partition to its salt bucket count."""
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sketch = call_function(
        "approx_top_k", xxhash64(*keys), lit(_MAX_HOT_KEYS), lit(_MAX_TRACKED_KEYS)
    )
    n_rows, frequent_keys = df.agg(F.count("*"), sketch).first()
    rows_per_bucket = max(n_rows / (n_partitions * _SALT_BUCKETS_PER_PARTITION), 1)
    return {
        key_hash: math.ceil(count / rows_per_bucket)
        for key_hash, count in frequent_keys or []
        if count > _SALT_BUCKETS_PER_PARTITION / 2 * rows_per_bucket
    }


def _join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str, nulls_match: bool
) -> DataFrame:
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = [
        (
            col(key).eqNullSafe(col(right_key))
            if nulls_match
            else col(key) == col(right_key)
        )
        for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )
