"""Fit logistic models by minimising summed log loss plus an L2 penalty on unscaled coefficients.

Balances before and after a payment are nearly collinear and amounts have a long tail. On such features Spark
ML's L-BFGS needs hundreds of passes over the data, whereas Newton's method needs about a dozen. Each pass here
is one distributed aggregation of loss, gradient and Hessian for up to hundreds of models at once: all folds
and penalties of a cross-validation, or all weeks of a backtest, share the same scans.
"""

import itertools
import logging
import math
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.models import likelihood
from riskloom.models.likelihood import (
    FIRST_FEATURE_INDEX,
    Derivatives,
    DesignSpec,
    add,
    count_labels,
    compute_derivatives,
    pack,
)
from riskloom.models.logistic import LogisticModel
from riskloom.operators.encoding import FeatureSet, Vocabulary
from riskloom.operators.features import with_balance_changes
from riskloom.operators.sampling import require_both_labels
from riskloom.schema import FRAUD, LABEL, LEGITIMATE

# Serialise the task code with each job, so executors need numpy but not this package.
cloudpickle.register_pickle_by_value(likelihood)

log = logging.getLogger(__name__)

MAX_ITERATIONS = 600

_LOSS_NOISE = 1e-12
_LOSS_TOLERANCE = 1e-9
_GRADIENT_TOLERANCE = 1e-4
# Armijo condition: a step must achieve at least this fraction of the decrease predicted by the gradient.
_MIN_IMPROVEMENT = 1e-4
# After this many steps without improvement, the loss is minimal to within floating-point precision.
_MAX_STALLED_STEPS = 20
_ROWS_PER_TASK = 100_000
_RESULTS_PER_MERGE = 128
_MODELS_PER_PASS = 256


@dataclass(frozen=True)
class Objective:
    """A training objective: log loss plus ``penalty / 2`` times the squared weights. The intercept is not penalised.

    If ``balanced``, rows are weighted so that both labels count equally. ``groups`` limits the training rows
    to those values of the group column.
    """

    features: FeatureSet
    penalty: float = 1.0
    balanced: bool = False
    groups: tuple[int, ...] | range | None = None


def fit_logistic(
    train_df: DataFrame,
    features: FeatureSet,
    penalty: float = 1.0,
    balanced: bool = False,
) -> LogisticModel:
    """Fit one model to labelled payments whose features are finite."""
    return fit_many(train_df, [Objective(features, penalty, balanced)])[0]


def fit_many(
    train_df: DataFrame,
    objectives: Sequence[Objective],
    group: str | None = None,
    max_iterations: int = MAX_ITERATIONS,
) -> list[LogisticModel]:
    """Fit several models in shared passes. Fails before fitting if any model's training data lacks a class."""
    if not objectives:
        return []
    inputs = list(
        dict.fromkeys(
            item for obj in objectives for item in _get_model_inputs(obj.features)
        )
    )
    blocks = _to_block_rdd(train_df, group, inputs).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    try:
        counts = blocks.map(count_labels).fold(Counter(), Counter.__add__)
        optimizers = [_start(objective, inputs, counts) for objective in objectives]
        coalesced_blocks = blocks.coalesce(math.ceil(counts.total() / _ROWS_PER_TASK))
        for optimizer_batch in itertools.batched(optimizers, _MODELS_PER_PASS):
            _minimise(coalesced_blocks, optimizer_batch, max_iterations)
    finally:
        blocks.unpersist()
    return [
        LogisticModel(
            obj.features,
            float(opt.best[0]),
            tuple(opt.best[1:].tolist()),
            converged=opt.converged,
        )
        for obj, opt in zip(objectives, optimizers)
    ]


def _get_model_inputs(features: FeatureSet) -> list[str | Vocabulary]:
    return (
        [*features.numeric, features.category]
        if features.category
        else [*features.numeric]
    )


def _to_block_rdd(
    df: DataFrame, group: str | None, inputs: Sequence[str | Vocabulary]
) -> RDD:
    features = (
        F.col(item) if isinstance(item, str) else F.zeroifnull(item.index() + 1)
        for item in inputs
    )
    columns = [F.col(LABEL), F.col(group) if group else F.lit(0), *features]
    n_cols = len(columns)
    doubles = with_balance_changes(df).select(
        *(col.cast("double").alias(f"c{i}") for i, col in enumerate(columns))
    )
    return doubles.mapInArrow(pack, "block binary").rdd.map(
        lambda row: np.frombuffer(row.block).reshape(n_cols, -1)
    )


class _NewtonOptimizer:
    """Damped Newton's method for one model. The caller passes the derivatives at ``trial`` to ``report``."""

    def __init__(self, design: DesignSpec, penalty: float, start: np.ndarray):
        self.design = design
        self.trial = self.best = start
        self.finished = self.converged = False
        self._ridge = np.append(0.0, np.full(len(start) - 1, penalty))
        self._best_loss = math.inf
        self._promised = 0.0
        self._idle_steps = 0
        self._is_last_step = False

    def report(self, derivatives: Derivatives) -> None:
        penalty_gradient = self._ridge * self.trial
        loss = derivatives.loss + penalty_gradient @ self.trial / 2
        is_accepted = (
            loss
            <= self._best_loss * (1 + _LOSS_NOISE) - _MIN_IMPROVEMENT * self._promised
        )
        if self._is_last_step:
            self.best, self.finished = self.trial if is_accepted else self.best, True
        elif is_accepted:
            self._step_on(derivatives, loss, derivatives.gradient + penalty_gradient)
        else:
            self._shorten_step(loss)

    def _step_on(
        self, derivatives: Derivatives, loss: float, gradient: np.ndarray
    ) -> None:
        if not np.isfinite(derivatives.hessian).all():
            raise ValueError("The features are too large to fit a model to.")
        step = _solve_newton_system(derivatives.hessian, self._ridge, -gradient)
        self._idle_steps += loss >= self._best_loss
        self.best, self._best_loss, self._promised = self.trial, loss, -gradient @ step
        self.trial = self.best + step

        # Require both criteria: a huge amount can falsely satisfy one by inflating the curvature or gradient scale.
        loss_converged = self._promised <= _LOSS_TOLERANCE * loss
        gradient_converged = np.all(
            np.abs(gradient)
            <= _GRADIENT_TOLERANCE * (derivatives.gradient_scale + 1e-6)
        )
        self.converged = bool(loss_converged and gradient_converged)
        self._is_last_step = self.converged or self._idle_steps > _MAX_STALLED_STEPS

    def _shorten_step(self, loss: float) -> None:
        """Backtrack using quadratic interpolation, clamping the shrink factor to [0.1, 0.5]."""
        shrink_factor = self._promised / (2 * (loss - self._best_loss + self._promised))
        shrink_factor = min(0.5, max(0.1, shrink_factor))
        self.trial = self.best + shrink_factor * (self.trial - self.best)
        self._promised *= shrink_factor


def _solve_newton_system(
    hessian: np.ndarray, ridge: np.ndarray, rhs: np.ndarray
) -> np.ndarray:
    """Solve for the Newton step using the Schur complement of the diagonal block of category levels.

    The dense block is scaled to a unit diagonal, and a small jitter keeps the system solvable with collinear features.
    """
    n_dense, tiny = len(hessian), np.finfo(float).tiny
    dense_block = hessian[:, :n_dense] + np.diag(ridge[:n_dense])
    cross_block = hessian[:, n_dense:]
    level_diag = np.maximum(cross_block[0] + ridge[n_dense:], tiny)
    scale = np.sqrt(np.maximum(np.diag(dense_block), tiny))
    schur = (dense_block - (cross_block / level_diag) @ cross_block.T) / np.outer(
        scale, scale
    ) + 1e-14 * np.eye(n_dense)
    step = (
        np.linalg.solve(
            schur, (rhs[:n_dense] - cross_block @ (rhs[n_dense:] / level_diag)) / scale
        )
        / scale
    )
    return np.append(step, (rhs[n_dense:] - step @ cross_block) / level_diag)


def _start(
    objective: Objective, inputs: Sequence[str | Vocabulary], counts: Counter
) -> _NewtonOptimizer:
    """Create an optimizer that starts from the best intercept-only model."""
    label_counts = Counter()
    for (group, label), count in counts.items():
        if objective.groups is None or group in objective.groups:
            label_counts[label] += count
    require_both_labels(label_counts)

    weights = [
        label_counts.total() / (2 * label_counts[y]) if objective.balanced else 1.0
        for y in (LEGITIMATE, FRAUD)
    ]
    features = objective.features
    category = objective.features.category
    design = DesignSpec(
        numeric_lines=tuple(
            FIRST_FEATURE_INDEX + inputs.index(name) for name in features.numeric
        ),
        category_line=(
            FIRST_FEATURE_INDEX + inputs.index(category) if category else None
        ),
        levels=len(category.levels) if category else 0,
        label_weights=tuple(weights),
        groups=objective.groups,
    )
    odds = (
        weights[FRAUD]
        * label_counts[FRAUD]
        / (weights[LEGITIMATE] * label_counts[LEGITIMATE])
    )
    return _NewtonOptimizer(
        design,
        objective.penalty,
        np.append(math.log(odds), np.zeros(len(features.names))),
    )


def _minimise(
    blocks: RDD, optimizers: Sequence[_NewtonOptimizer], max_iterations: int
) -> None:
    passes = 0
    while passes < max_iterations and (
        pending := [opt for opt in optimizers if not opt.finished]
    ):
        passes += 1
        for opt, derivatives in zip(pending, _sum_derivatives(blocks, pending)):
            opt.report(derivatives)
    log.info("Fitted %d model(s) in %d passes.", len(optimizers), passes)
    if n_unconverged := sum(not opt.converged for opt in optimizers):
        log.warning(
            "%d model(s) did not converge. They keep the best weights found and are marked so.",
            n_unconverged,
        )


def _sum_derivatives(
    blocks: RDD, optimizers: Sequence[_NewtonOptimizer]
) -> list[Derivatives]:
    trials = [(opt.design, opt.trial) for opt in optimizers]
    depth = math.ceil(math.log(max(2, blocks.getNumPartitions()), _RESULTS_PER_MERGE))
    return blocks.map(
        lambda block: [compute_derivatives(block, *trial) for trial in trials]
    ).treeReduce(add, depth)
