"""Conform source columns to the schema that a job expects."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import isnotnull


class MissingColumnsError(ValueError):
    """Raised when a source is missing required columns."""


def conform_columns(
    source: DataFrame,
    required: Sequence[str],
    optional: Sequence[str] = (),
    renames: Mapping[str, str] | None = None,
) -> DataFrame:
    """Select ``required`` and ``optional`` columns, adding missing optional ones as null strings.

    Names are compared case-sensitively after applying ``renames``, regardless of the session
    setting. Other columns are dropped.
    """
    names = [(renames or {}).get(name, name) for name in source.columns]
    missing = [name for name in required if name not in names]
    if missing:
        raise MissingColumnsError(
            f"the source lacks required columns: {', '.join(missing)}"
        )

    expected = [*required, *optional]
    # Rename by position so that an extra "City" column is not resolved as "city".
    disambiguated = [
        name if name in expected else f"_unused_{i}" for i, name in enumerate(names)
    ]
    return source.toDF(*disambiguated).selectExpr(
        *(
            f"`{name}`" if name in names else f"CAST(NULL AS STRING) AS `{name}`"
            for name in expected
        )
    )


def all_not_null(*names: str) -> Column:
    """Check that all the columns are non-null, in a form that supports predicate pushdown."""
    return reduce(and_, map(isnotnull, names))
