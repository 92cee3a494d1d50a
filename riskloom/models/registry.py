"""Queries on the registry of deployed models, such as the current model and each model's validity interval."""

from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from riskloom.functions.constants import constant_array
from riskloom.models.logistic import (
    SERVING_FEATURE_SET,
    LogisticModel,
    weighted_sum_sql,
    with_predictions,
)
from riskloom.operators.features import with_balance_changes

WEIGHT_COLUMNS = ("w_amount", "w_orig", "w_dest")

MIN_EPOCH_MICROS = -(2**63)
MAX_EPOCH_MICROS = 2**63 - 1


class ValidityInterval(NamedTuple):
    """The half-open interval ``[start, end)`` during which a model is active, in epoch microseconds."""

    start: int
    end: int
    model: LogisticModel


def _model_from_entry(entry: Row) -> LogisticModel:
    return LogisticModel(
        SERVING_FEATURE_SET,
        entry.intercept,
        (entry.w_amount, entry.w_orig, entry.w_dest),
        entry.model_id,
    )


def _require_non_empty(entries: list[Row]) -> list[Row]:
    if not entries:
        raise ValueError("The model registry is empty.")
    return entries


def get_first_model(registry: DataFrame) -> LogisticModel:
    """Return the model with the lowest id."""
    return _model_from_entry(*_require_non_empty(registry.orderBy("model_id").take(1)))


def get_current_model(registry: DataFrame) -> LogisticModel:
    """Return the model with the highest id."""
    return _model_from_entry(
        *_require_non_empty(registry.orderBy(F.desc("model_id")).take(1))
    )


def score_with_all_models(payments: DataFrame, registry: DataFrame) -> DataFrame:
    """Score scorable payments with every registered model, returning one row per payment and ``model_id``.

    Weights are embedded as constant arrays (40 bytes per model), so the generated code is the same for any model count.
    """
    entries = _require_non_empty(
        registry.select("model_id", "intercept", *WEIGHT_COLUMNS).collect()
    )
    arrays = (
        constant_array(values).alias(name)
        for name, values in zip(entries[0].asDict(), zip(*entries))
    )
    max_abs_weight = max(
        abs(entry[name]) for entry in entries for name in WEIGHT_COLUMNS
    )
    weighted_sum = weighted_sum_sql(
        SERVING_FEATURE_SET.numeric, WEIGHT_COLUMNS, max_abs_weight
    )
    exploded = with_balance_changes(payments).select(
        "*", F.inline(F.arrays_zip(*arrays))
    )
    return with_predictions(
        exploded.withColumn("margin", F.expr(f"intercept + {weighted_sum}")).drop(
            "intercept", *WEIGHT_COLUMNS
        )
    )


def get_validity_intervals(registry: DataFrame) -> list[ValidityInterval]:
    """Return contiguous model validity intervals covering the entire timeline.

    The active model is the one with the highest id deployed so far, or the lowest id before any deployment.
    Deploying an older model after a newer one therefore has no effect.
    """
    activations = [(MIN_EPOCH_MICROS, get_first_model(registry))]
    deployments = registry.withColumn("deployed_at", F.unix_micros("deployed_at"))
    for entry in deployments.orderBy(
        "deployed_at", F.desc("model_id")
    ).toLocalIterator():
        if entry.model_id > activations[-1][1].model_id:
            activations.append((entry.deployed_at, _model_from_entry(entry)))
    ends = [start for start, _ in activations[1:]] + [MAX_EPOCH_MICROS]
    return [
        ValidityInterval(start, end, model)
        for (start, model), end in zip(activations, ends)
    ]
