"""Free-text cleaning. Trimming removes ordinary spaces only, not tabs or non-breaking spaces."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, lower, nullif, regexp_replace, trim


def empty_to_null(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def blank_to_null(text: Column | str) -> Column:
    """Trim the text and return null if the result is empty."""
    return empty_to_null(trim(text))


def fold_case_and_spaces(text: Column | str) -> Column:
    """Normalise text for comparison: lowercase it, collapse repeated spaces and trim."""
    return trim(regexp_replace(lower(text), " {2,}", " "))
