"""A model stored together with the account profiles it was trained with."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from riskloom.models.logistic import LogisticModel
from riskloom.operators.accounts import ACCOUNT_KEY
from riskloom.schema import ACCOUNT_FEATURES
from riskloom.workspace import materialize_parquet


@dataclass(frozen=True)
class ModelBundle:
    """Artifacts required for scoring. ``account_totals`` is set if and only if the model uses account features."""

    model: LogisticModel
    account_totals: DataFrame | None = None

    def __post_init__(self) -> None:
        if _uses_profiles(self.model) != (self.account_totals is not None):
            raise ValueError(
                "Account totals belong with a model that has account features, and only there."
            )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        model = LogisticModel.load(spark, path)
        return cls(
            model,
            spark.read.parquet(f"{path}/profiles") if _uses_profiles(model) else None,
        )


def store_account_totals(totals: DataFrame, path: str) -> DataFrame:
    """Write a bundle's account profiles and return the stored DataFrame.

    Save a model to the same path to complete the bundle. Partitions are sorted by account key to enable data
    skipping on account lookups.
    """
    return materialize_parquet(
        totals.sortWithinPartitions(*ACCOUNT_KEY), f"{path}/profiles"
    )


def _uses_profiles(model: LogisticModel) -> bool:
    return not set(ACCOUNT_FEATURES).isdisjoint(model.features.numeric)
