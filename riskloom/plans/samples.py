"""Queries that sample the history. Results are deterministic for a given seed, regardless of table layout."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.labels import is_legitimate
from riskloom.operators.sampling import (
    SAMPLE_SEED,
    SPLIT_SEED,
    balance_labels,
    sample_exactly,
    sample_fraction,
    with_split,
)
from riskloom.schema import HISTORY_KEY, LABEL
from riskloom.sources.datasets import read_history

EXPLORATION_FRACTION = 0.1
LEGITIMATE_SAMPLE_SIZE = 812


def bernoulli_sample(
    spark: SparkSession, data_dir: str, *, seed: int = SAMPLE_SEED
) -> DataFrame:
    """Sample about 10% of the history for exploration."""
    return sample_fraction(
        read_history(spark, data_dir), EXPLORATION_FRACTION, HISTORY_KEY, seed
    )


def exact_sample(
    spark: SparkSession, data_dir: str, *, seed: int = SAMPLE_SEED
) -> DataFrame:
    """Sample exactly 812 legitimate payments, or return all of them if there are fewer."""
    legitimate = read_history(spark, data_dir).filter(is_legitimate())
    return sample_exactly(legitimate, LEGITIMATE_SAMPLE_SIZE, HISTORY_KEY, seed)


def undersample_majority(
    spark: SparkSession, data_dir: str, *, seed: int = SAMPLE_SEED
) -> DataFrame:
    """Keep all fraudulent payments and undersample legitimate payments to the same count."""
    return balance_labels(read_history(spark, data_dir), HISTORY_KEY, seed)


def stratified_split(
    spark: SparkSession, data_dir: str, *, seed: int = SPLIT_SEED
) -> DataFrame:
    """Split labelled payments 80/20 into training and test sets, stratified by label."""
    return with_split(read_history(spark, data_dir), HISTORY_KEY, seed=seed).select(
        *HISTORY_KEY, LABEL, "split"
    )
