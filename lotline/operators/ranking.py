"""Top-N and latest-row selection per key.

Spark optimises a filter on ``row_number`` into a window group limit on both sides of the shuffle.
Each task therefore shuffles at most N rows per key, even for heavily skewed keys.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc_nulls_last, xxhash64

from lotline.operators.joins import lookup_join


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows per key by ``order_by``, ranked from 1 in ``rank_col``.

    Null keys compare equal. ``order_by`` should break all ties so task retries are deterministic.
    """
    # Spark compares a prefix of the first sort column first; hashing a composite key lets that
    # prefix resolve comparisons between keys.
    partition_cols = [xxhash64(*keys), *keys] if len(keys) > 1 else keys
    row_number = F.row_number().over(
        Window.partitionBy(*partition_cols).orderBy(*order_by)
    )
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= limit)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key by ``order_by``, with all its columns."""
    return top_per_key(df, keys, order_by, 1, "_rank").drop("_rank")


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key, sorting by ``order_by`` descending with nulls last."""
    return first_per_key(df, keys, [desc_nulls_last(name) for name in order_by])


def all_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_col: str, row_id_col: str
) -> DataFrame:
    """Return all rows tied for their key's maximum ``order_col``, which must be non-null.

    All rows of a key may tie, so this joins on the per-key maximum instead of ranking in a window.
    """
    multi_version_keys = (
        df.groupBy(*keys)
        .agg(F.min(order_col).alias("_least"), F.max(order_col).alias("_greatest"))
        .filter(col("_least") < col("_greatest"))
        .drop("_least")
    )
    joined = lookup_join(
        df, multi_version_keys, keys, spread_by=[row_id_col], nulls_match=True
    )
    return joined.filter(coalesce("_greatest", order_col) == col(order_col)).drop(
        "_greatest"
    )
