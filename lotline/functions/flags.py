"""Parsing of boolean flags from strings."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import lower, when

# Accepted boolean tokens, in lowercase.
TRUE_TOKENS = ("true", "t", "1", "yes", "y")
FALSE_TOKENS = ("false", "f", "0", "no", "n")


def parse_flag(text: Column) -> Column:
    """Parse a boolean token, ignoring case and surrounding spaces; return null if unrecognised."""
    return _find_token(text, before=r"(?i)\A *", after=r" *\z")


def embedded_flag(text: Column, key: str) -> Column:
    """The flag that follows ``key`` in loose key-and-value text such as ``{'is_FSBA': True}``.

    The text need not be JSON. Only the start of a value is looked at, so ``None`` and ``null``
    read as false. If the key occurs with both truth values, true wins.
    """
    return _find_token(
        lower(text), before=re.escape(key.lower()) + "[^a-z0-9]*+", after=""
    )


def _find_token(text: Column, before: str, after: str) -> Column:
    def matches_any(tokens: tuple[str, ...]) -> Column:
        return text.rlike(f"{before}(?:{'|'.join(tokens)}){after}")

    return when(matches_any(TRUE_TOKENS), True).when(matches_any(FALSE_TOKENS), False)
