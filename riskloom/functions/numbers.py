"""Numeric expressions for monetary columns that may contain null, NaN or infinite values."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def finite_sql(column: str) -> str:
    """Return a SQL predicate for finite values, which is null for null input. Spark orders NaN above infinity."""
    return f"abs(double(`{column}`)) < double('Infinity')"


def all_finite(*columns: str) -> Column:
    """Return true if no column is null, NaN or infinite. The result is never null, so it is safe to negate."""
    return F.expr(f"({' AND '.join(map(finite_sql, columns))}) IS TRUE")


def finite_or_null(column: str) -> Column:
    """Replace non-finite values with null so that aggregates skip them."""
    return F.expr(f"CASE WHEN {finite_sql(column)} THEN `{column}` END")


def sum_if(condition: Column, column: str) -> Column:
    """Sum a monetary column over the rows that match a condition, returning 0 if none do."""
    return F.coalesce(F.sum(F.when(condition, F.col(column))), F.lit(0.0))


def to_millionths(column: str) -> Column:
    """Convert a score to whole millionths so that floating-point noise does not break ties between scores."""
    return F.expr(f"rint(`{column}` * 1e6)")
