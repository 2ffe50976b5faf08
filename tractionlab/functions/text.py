"""Text clean-up expressions for categorical event fields.

Client apps send category values with stray case, padding and invisible
characters (``Browse``, `` REPORT``, ``confirm`` followed by a zero-width
space). Segments and filters compare the cleaned form: leading and trailing
white space and zero-width characters removed, then lower case.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped from both ends besides white space: zero-width space,
# zero-width non-joiner, zero-width joiner, word joiner, byte-order mark.
ZERO_WIDTH = "\u200b\u200c\u200d\u2060\ufeff"

_EDGE = "[\\s\\p{Z}" + ZERO_WIDTH + "]+"
_EDGE_PATTERN = f"^{_EDGE}|{_EDGE}$"


def strip_edges(value: Column) -> Column:
    """Remove white space (Unicode included) and zero-width characters at both ends."""
    return F.regexp_replace(value, _EDGE_PATTERN, "")


def strip_white_space(value: Column) -> Column:
    """Remove white space, and nothing else, at both ends."""
    return F.regexp_replace(value, r"^[\s\p{Z}]+|[\s\p{Z}]+$", "")


def clean_category(value: Column) -> Column:
    """Trimmed, lower-case form of a category value; null stays null."""
    return F.lower(strip_edges(value))


def clean_upper(value: Column) -> Column:
    """Trimmed, upper-case form, as used for country codes."""
    return F.upper(strip_edges(value))
