"""Surrogate keys."""

from pyspark.sql import Column
from pyspark.sql.functions import array, array_join, md5

# Placeholder for null key parts. Stored keys were hashed with this value, so it must not change.
NULL_KEY_PLACEHOLDER = "_dbt_utils_surrogate_key_null_"


def surrogate_key(*parts: Column) -> Column:
    """Return the MD5 hash of the parts joined by hyphens.

    The key is stable across runs and independent of other rows.
    """
    string_parts = array(*(part.cast("string") for part in parts))
    return md5(array_join(string_parts, "-", NULL_KEY_PLACEHOLDER))
