"""Column expressions for splitting texts."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def extract_matches(text: Column, pattern: str) -> Column:
    """Return all regex matches in order, or an empty array for null text."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(pattern), 0)


def window_starts(
    items: Column, width: Column | int, stride: Column | int = 1
) -> Column:
    """Return the zero-based start index of each full sliding window over an array."""
    last_start = F.size(items) - width
    return F.when(
        last_start >= 0, F.sequence(F.lit(0), last_start, F.lit(stride))
    ).otherwise(F.array())
