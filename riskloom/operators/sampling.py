"""Deterministic samples and splits of exact size.

Each row's id is hashed with the seed. A sample of n rows consists of the n smallest hashes, so sampling is a
simple filter once the n-th smallest is known. No rows are shuffled, and the result is independent of file layout
and task retries. Distinct bigint ids never collide; composite ids collide once in 2^64 pairs.
"""

import math
from collections.abc import Callable, Hashable, Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.labels import is_labelled
from riskloom.operators.selection import compute_order_statistics
from riskloom.schema import FRAUD, LABEL, LEGITIMATE

SAMPLE_SEED = 42
SPLIT_SEED = 2
TEST_SHARE = Fraction(1, 5)

StratumSizes = Mapping[Hashable, int]


class MissingLabelError(ValueError):
    """Raised when a label required for balancing or fitting has no rows."""

    def __init__(self, label: int):
        label_name = "fraud" if label == FRAUD else "legitimate"
        super().__init__(
            f"There are no usable {label_name} rows ({LABEL} = {label}) to balance or to train on."
        )


def _sampling_hash(row_id: Sequence[str], salt: str, seed: int) -> Column:
    """Hash the row id with a per-operation salt, so a sample and a split with the same seed are independent."""
    return F.xxhash64(F.lit(f"{salt}:{seed}"), *row_id)


def _assign_buckets(
    df: DataFrame,
    stratum: Column,
    row_hash: Column,
    get_cutoffs: Callable[[StratumSizes], Mapping[Hashable, Sequence[int]]],
) -> Column:
    """Return each row's zero-based bucket, ordering its stratum by hash and splitting after each cutoff rank."""
    sizes, thresholds = compute_order_statistics(
        df,
        stratum,
        row_hash,
        lambda sizes: [
            (key, rank)
            for key, ranks in get_cutoffs(sizes).items()
            for rank in ranks
            if 0 < rank < sizes[key]
        ],
    )
    bucket = F.lit(None).cast("int")
    for key, ranks in get_cutoffs(sizes).items():
        above_threshold = [
            (row_hash > thresholds[key, rank]).cast("int")
            for rank in ranks
            if (key, rank) in thresholds
        ]
        bucket = F.when(
            stratum == key, sum(above_threshold, F.lit(ranks.count(0)))
        ).otherwise(bucket)
    return bucket


def sample_fraction(
    df: DataFrame, fraction: float, row_id: Sequence[str], seed: int = SAMPLE_SEED
) -> DataFrame:
    """Sample each row independently with the given probability."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"A fraction lies between 0 and 1, not at {fraction}.")
    return df.filter(
        F.shiftrightunsigned(_sampling_hash(row_id, "fraction", seed), 2)
        < int(fraction * 2**62)
    )


def sample_exactly(
    df: DataFrame, size: int, row_id: Sequence[str], seed: int = SAMPLE_SEED
) -> DataFrame:
    """Sample ``size`` rows without replacement, or return all rows if there are fewer."""
    if size < 0:
        raise ValueError(f"A sample cannot have {size} rows.")
    bucket = _assign_buckets(
        df,
        F.lit("all"),
        _sampling_hash(row_id, "exact", seed),
        lambda sizes: {key: [size] for key in sizes},
    )
    return df.filter(bucket == 0)


def in_balanced_sample(
    df: DataFrame,
    row_id: Sequence[str],
    seed: int = SAMPLE_SEED,
    require_fraud: bool = True,
) -> Column:
    """Return a predicate matching all fraud rows and up to as many legitimate rows; null for other labels."""

    def get_balanced_cutoffs(sizes: StratumSizes) -> dict[Hashable, list[int]]:
        if require_fraud and FRAUD not in sizes:
            raise MissingLabelError(FRAUD)
        return {label: [sizes.get(FRAUD, 0)] for label in sizes}

    return (
        _assign_buckets(
            df.filter(is_labelled()),
            F.col(LABEL),
            _sampling_hash(row_id, "balance", seed),
            get_balanced_cutoffs,
        )
        == 0
    )


def balance_labels(
    df: DataFrame, row_id: Sequence[str], seed: int = SAMPLE_SEED
) -> DataFrame:
    """Undersample the legitimate rows to the number of fraud rows. Fails if there is no fraud."""
    return df.filter(in_balanced_sample(df, row_id, seed))


def allocate_test_sizes(
    sizes: StratumSizes, test_fraction: Fraction
) -> dict[Hashable, int]:
    """Round the total test size up and allocate it across labels using the largest remainder method."""
    total = sum(sizes.values())
    test_size = math.ceil(total * test_fraction)
    quotas = {label: test_size * size // total for label, size in sizes.items()}
    labels_by_remainder = sorted(
        sizes, key=lambda label: (-(test_size * sizes[label] % total), label)
    )
    for label in labels_by_remainder[: test_size - sum(quotas.values())]:
        quotas[label] += 1
    return quotas


def with_split(
    df: DataFrame,
    row_id: Sequence[str],
    test_fraction: Fraction = TEST_SHARE,
    seed: int = SPLIT_SEED,
) -> DataFrame:
    """Return labelled rows with a ``split`` of 'train' or 'test', stratified by label to within one row."""
    labelled = df.filter(is_labelled())
    bucket = _assign_buckets(
        labelled,
        F.col(LABEL),
        _sampling_hash(row_id, "split", seed),
        lambda sizes: {
            label: [quota]
            for label, quota in allocate_test_sizes(sizes, test_fraction).items()
        },
    )
    return labelled.withColumn("split", F.when(bucket == 0, "test").otherwise("train"))


def with_folds(
    df: DataFrame, num_folds: int, row_id: Sequence[str], seed: int = SPLIT_SEED
) -> DataFrame:
    """Return labelled rows with a zero-based ``fold`` column, stratified by label."""
    labelled = df.filter(is_labelled())
    fold = _assign_buckets(
        labelled,
        F.col(LABEL),
        _sampling_hash(row_id, "folds", seed),
        lambda sizes: {
            label: [size * k // num_folds for k in range(1, num_folds)]
            for label, size in sizes.items()
        },
    )
    return labelled.withColumn("fold", fold)


def require_both_labels(sizes: StratumSizes) -> None:
    """Raise ``MissingLabelError`` unless both fraud and legitimate rows are present."""
    for label in (FRAUD, LEGITIMATE):
        if not sizes.get(label):
            raise MissingLabelError(label)
