"""Encode payments as feature vectors for a model."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.constants import constant_array_sql
from riskloom.operators.frames import create_small_dataframe
from riskloom.operators.joins import MAX_BROADCAST_BYTES, fits_broadcast, lookup_join
from riskloom.operators.ordering import rank_rows

_MAX_COLLECTED_LEVELS = 1000


def _collect_sorted_if_small(values_df: DataFrame) -> list[str] | None:
    """Collect the values in code point order, or return None if there are too many.

    For a small set of values, collecting is cheaper than estimating its size.
    """
    rows = values_df.limit(_MAX_COLLECTED_LEVELS).collect()
    return (
        sorted(value for (value,) in rows)
        if len(rows) < _MAX_COLLECTED_LEVELS
        else None
    )


def _one_hot_encode(index: Column, num_levels: int) -> Column:
    """One-hot encode a level index as an array of 0/1 indicators.

    An array is used because Spark column names are case-insensitive: ``type_DEBIT`` and ``type_debit`` would collide.
    """
    one_hot = F.array_insert(F.array_repeat(F.lit(0), num_levels - 1), index + 1, 1)
    return F.coalesce(one_hot, F.array_repeat(F.lit(0), num_levels))


@dataclass(frozen=True)
class LevelTable:
    """A persisted lookup table from categorical level to ``<column>_index``. Supports any cardinality."""

    column: str
    levels: DataFrame

    @classmethod
    def learn(cls, df: DataFrame, path: str, column: str = "type") -> Self:
        """Write the distinct non-null values of a column with their zero-based index in code point order."""
        values_df = df.select(column).dropna().distinct()
        if (levels := _collect_sorted_if_small(values_df)) is None:
            ranked_df = rank_rows(values_df, [], [column], "rank")
        else:
            ranked_df = create_small_dataframe(
                df.sparkSession,
                enumerate(levels, start=1),
                f"rank int, {column} string",
            ).coalesce(1)
        ranked_df.selectExpr(column, f"int(rank - 1) AS {column}_index").write.parquet(
            path
        )
        return cls.load(df.sparkSession, path, column)

    @classmethod
    def load(cls, spark: SparkSession, path: str, column: str = "type") -> Self:
        return cls(
            column,
            spark.read.schema(f"{column} string, {column}_index int").parquet(path),
        )

    def encode(self, df: DataFrame, id_columns: Sequence[str]) -> DataFrame:
        """Add ``<column>_index`` and ``<column>_flags``. Null or unseen values get a null index and all-zero flags."""
        flags = _one_hot_encode(F.col(f"{self.column}_index"), self.levels.count())
        return lookup_join(df, self.levels, [self.column], id_columns).withColumn(
            f"{self.column}_flags", flags
        )


@dataclass(frozen=True)
class Vocabulary:
    """The ordered categorical levels that a model has weights for. Null and unseen values match no level."""

    column: str
    levels: tuple[str, ...] | tuple[int, ...]

    @classmethod
    def learn(
        cls, df: DataFrame, column: str = "type", max_bytes: int = MAX_BROADCAST_BYTES
    ) -> Self:
        """Build a vocabulary from the distinct non-null values of a column, in code point order.

        The whole model is sent to every task, so its levels must fit within ``max_bytes``.
        """
        values_df = df.select(column).dropna().distinct()
        if (levels := _collect_sorted_if_small(values_df)) is None:
            if not fits_broadcast(values_df, max_bytes):
                raise ValueError(
                    f"The distinct values of {column} take more than the {max_bytes:,} bytes of a model."
                )
            levels = sorted(level for (level,) in values_df.collect())
        return cls(column, tuple(levels))

    @classmethod
    def from_dict(cls, data: dict) -> Self:
        return cls(data["column"], tuple(data["levels"]))

    @property
    def names(self) -> tuple[str, ...]:
        """The name of each level's indicator, such as ``type_TRANSFER``."""
        return tuple(f"{self.column}_{level}" for level in self.levels)

    def index_sql(self) -> str:
        """Return SQL for the zero-based index of the row's level, or null if no level matches."""
        if not self.levels:
            return "int(NULL)"
        return f"int(nullifzero(array_position({constant_array_sql(self.levels)}, `{self.column}`)) - 1)"

    def index(self) -> Column:
        return F.expr(self.index_sql())

    def flags(self) -> Column:
        """Return the one-hot encoding as an array of 0/1 indicators."""
        return _one_hot_encode(self.index(), len(self.levels))


@dataclass(frozen=True)
class FeatureSet:
    """Ordered model inputs: numeric columns followed by at most one one-hot encoded categorical column."""

    numeric: tuple[str, ...]
    category: Vocabulary | None = None

    @classmethod
    def from_dict(cls, data: dict) -> Self:
        category = data["category"] and Vocabulary.from_dict(data["category"])
        return cls(tuple(data["numeric"]), category)

    @property
    def names(self) -> tuple[str, ...]:
        return self.numeric + (self.category.names if self.category else ())

    def values(self) -> Column:
        """Return the features as an array of doubles, in the order of ``names``."""
        numeric = F.array(*self.numeric).cast("array<double>")
        return (
            F.concat(numeric, self.category.flags().cast("array<double>"))
            if self.category
            else numeric
        )

    def vector(self) -> Column:
        """Return the features as a Spark ML vector."""
        return array_to_vector(self.values())
