"""Constant arrays for lookups in column expressions."""

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

_ELEMENT_TYPES = {str: "string", int: "bigint", float: "double"}


def constant_array_sql(values: Iterable[str] | Iterable[int] | Iterable[float]) -> str:
    """Return SQL for a non-empty array as one constant-folded JSON literal, hex-encoded to avoid escaping."""
    items = list(values)
    return f"from_json(string(X'{json.dumps(items).encode().hex()}'), 'array<{_ELEMENT_TYPES[type(items[0])]}>')"


def constant_array(values: Iterable[str] | Iterable[int] | Iterable[float]) -> Column:
    """Build a non-empty array column of any length. ``lit`` would send each element to the JVM separately."""
    return F.expr(constant_array_sql(values))
