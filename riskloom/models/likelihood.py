"""Executor-side code for fitting logistic models: log loss and its derivatives over a block of training rows."""

from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# A block is a transposed matrix with one row per training column: the label, the group, then the features.
LABEL_INDEX = 0
GROUP_INDEX = 1
FIRST_FEATURE_INDEX = 2


class DesignSpec(NamedTuple):
    """A model's feature indices within a block, along with its class weights and group filter."""

    numeric_lines: tuple[int, ...]
    category_line: int | None
    levels: int
    label_weights: tuple[float, float]
    groups: tuple[int, ...] | range | None


class Derivatives(NamedTuple):
    """Loss and derivatives summed over rows. Coefficient order is intercept, numeric features, category levels."""

    loss: float
    gradient: np.ndarray
    hessian: np.ndarray
    """The Hessian rows for the intercept and numeric features. The omitted block of category levels is diagonal,
    and its values equal the level entries of the intercept row."""
    gradient_scale: np.ndarray
    """The sum of the absolute per-row gradient contributions, i.e. the gradient's size without cancellation."""


def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack each batch of doubles into one binary block to avoid converting rows again on later passes."""
    for batch in batches:
        block = np.stack([column.to_numpy() for column in batch.columns])
        yield pa.record_batch([pa.array([block.tobytes()], pa.binary())], ["block"])


def count_labels(block: np.ndarray) -> Counter:
    """Count training rows per ``(group, label)``."""
    codes, counts = np.unique(
        2 * block[GROUP_INDEX] + block[LABEL_INDEX], return_counts=True
    )
    return Counter(
        {divmod(int(code), 2): int(count) for code, count in zip(codes, counts)}
    )


def compute_derivatives(
    block: np.ndarray, design: DesignSpec, coefficients: np.ndarray
) -> Derivatives:
    """Compute a block's log loss and derivatives, summing by level to avoid materialising one-hot columns."""
    if isinstance(design.groups, range):
        block = block[
            :,
            (design.groups.start <= block[GROUP_INDEX])
            & (block[GROUP_INDEX] < design.groups.stop),
        ]
    elif design.groups is not None:
        block = block[:, np.isin(block[GROUP_INDEX], design.groups)]
    is_fraud = block[LABEL_INDEX] == 1
    inputs = np.vstack([np.ones(block.shape[1]), block[list(design.numeric_lines)]])
    n_dense = len(inputs)
    # Level 0 marks rows that match no category level. It has no coefficient.
    level = (
        np.zeros(block.shape[1], int)
        if design.category_line is None
        else block[design.category_line].astype(int)
    )

    def sum_by_level(values: np.ndarray) -> np.ndarray:
        return (
            np.bincount(level, values, design.levels + 1)[1:]
            if design.levels
            else np.empty(0)
        )

    margin = (
        coefficients[:n_dense] @ inputs + np.append(0.0, coefficients[n_dense:])[level]
    )
    error_logit = np.where(is_fraud, -margin, margin)
    losses = np.logaddexp(0.0, error_logit)
    error_prob = np.exp(error_logit - losses)
    weight = np.where(is_fraud, design.label_weights[1], design.label_weights[0])
    abs_residual = weight * error_prob
    residual = np.where(is_fraud, -abs_residual, abs_residual)
    weighted_inputs = inputs * (abs_residual * np.exp(-losses))

    cross_block = np.stack([sum_by_level(values) for values in weighted_inputs])
    return Derivatives(
        loss=float(weight @ losses),
        gradient=np.append(inputs @ residual, sum_by_level(residual)),
        hessian=np.hstack([weighted_inputs @ inputs.T, cross_block]),
        gradient_scale=np.append(
            np.abs(inputs) @ abs_residual, sum_by_level(abs_residual)
        ),
    )


def add(left: Sequence[Derivatives], right: Sequence[Derivatives]) -> list[Derivatives]:
    """Sum two partial aggregates, model by model."""
    return [
        Derivatives(*(a + b for a, b in zip(lhs, rhs))) for lhs, rhs in zip(left, right)
    ]
