"""Utilities for building DataFrames and controlling their query plans."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few local rows. Using Arrow embeds them in the plan and avoids Python tasks."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def collect_bounded(rows: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect a small result, raising ``ValueError`` above ``max_rows`` instead of exhausting driver memory."""
    collected = rows.limit(max_rows + 1).collect()
    if len(collected) > max_rows:
        raise ValueError(
            f"Expected at most {max_rows:,} {description}, but there are more."
        )
    return collected


def with_columns_evaluated_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that they are evaluated only once per row.

    Catalyst pushes a filter through a projection by inlining the projected expressions, so a filter on
    five fields of a parsed message would parse it five times. A generator blocks this predicate pushdown.
    """
    fields = F.struct(*(column.alias(name) for name, column in columns.items()))
    return rows.select("*", F.inline_outer(F.array(fields)))


def fill_missing_keys(keys_df: DataFrame, totals_df: DataFrame) -> DataFrame:
    """Left join a small table of keys to their totals, filling missing totals with zero."""
    return keys_df.join(totals_df, keys_df.columns, "left").fillna(0)
