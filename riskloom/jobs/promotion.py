"""Retrain with labelled live payments, and promote the candidate only if it outperforms the current model."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.models.fitting import fit_logistic
from riskloom.models.logistic import (
    SERVING_FEATURE_SET,
    SPARK_ML_FOLDER,
    LogisticModel,
    score_with_margins,
)
from riskloom.models.registry import WEIGHT_COLUMNS, get_current_model
from riskloom.operators.cleaning import filter_labelled_scorable, filter_scorable
from riskloom.operators.evaluation import log_loss
from riskloom.operators.frames import create_small_dataframe
from riskloom.operators.verdicts import with_standing_label
from riskloom.schema import LABEL, MONEY_FIELDS, REGISTRY_SCHEMA
from riskloom.sources.files import StoragePath
from riskloom.sources.tables import BatchAppendTable
from riskloom.workspace import materialize

CURRENT, CANDIDATE = "current", "candidate"
_COMPARISON_SCHEMA = (
    "model string, train_rows bigint, test_rows bigint, intercept double, w_amount double, w_orig double, "
    "w_dest double, log_loss double, chosen boolean"
)
# Refitting on the same rows can change the loss through rounding error. A relative improvement below this is a tie.
_TIE_TOLERANCE = 1e-9


def _load_or_fit_candidate(train_df: DataFrame, path: str) -> LogisticModel:
    """Load the candidate saved by an interrupted run, or fit and save one. Export it to Spark ML if needed."""
    spark = train_df.sparkSession
    try:
        candidate = LogisticModel.load(spark, path)
    except FileNotFoundError:
        candidate = fit_logistic(train_df, SERVING_FEATURE_SET, balanced=True)
        candidate.save(spark, path)
    if not (StoragePath(spark, path) / SPARK_ML_FOLDER).exists():
        candidate.export(spark, path)
    return candidate


def _compare_models(
    models: dict[str, LogisticModel], train_count: int, holdout_df: DataFrame
) -> DataFrame:
    scored_df = score_with_margins(
        holdout_df, {name: model.margin() for name, model in models.items()}, "model"
    )
    # With balanced class weights, the weighted mean loss equals the mean of the per-class means.
    results = (
        log_loss(scored_df, ["model", LABEL])
        .groupBy("model")
        .agg(F.avg("log_loss"), F.sum("scored_rows"))
        .collect()
    )
    losses = {name: loss for name, loss, _ in results}
    test_count = max((row_count for *_, row_count in results), default=0)
    best_model_name = (
        CANDIDATE
        if losses and losses[CANDIDATE] < losses[CURRENT] * (1 - _TIE_TOLERANCE)
        else CURRENT
    )
    rows = (
        (
            name,
            train_count,
            test_count,
            model.intercept,
            *model.weights,
            losses.get(name),
            name == best_model_name,
        )
        for name, model in models.items()
    )
    return create_small_dataframe(holdout_df.sparkSession, rows, _COMPARISON_SCHEMA)


def retrain_and_promote(
    history: DataFrame,
    messages: DataFrame,
    label_events: DataFrame,
    registry: DataFrame,
    holdout_start: datetime,
    output_dir: str,
) -> DataFrame:
    """Fit on the history and older labelled messages, and compare with the current model on the holdout set.

    Writes the ``candidate``, the ``comparison`` and a new ``registry`` to ``output_dir``, and returns the comparison.
    The registry holds all earlier models, plus the candidate as the current model if it performed better. Each
    output is written once, so a repeated or resumed run never deploys a model twice.
    """
    spark = history.sparkSession
    comparison = BatchAppendTable(spark, f"{output_dir}/comparison")
    new_registry = BatchAppendTable(spark, f"{output_dir}/registry")
    current_model = get_current_model(registry)
    if not comparison.batch_ids():
        labelled_df = with_standing_label(
            filter_scorable(messages), label_events
        ).select("msg_time", *MONEY_FIELDS, LABEL)
        labelled_df = materialize(labelled_df, "judged-messages")
        is_holdout = F.col("msg_time") >= F.lit(holdout_start)
        train_df = filter_labelled_scorable(history).select(*MONEY_FIELDS, LABEL)
        train_df = train_df.unionByName(
            labelled_df.filter(~is_holdout).drop("msg_time")
        )
        models = {
            CURRENT: current_model,
            CANDIDATE: _load_or_fit_candidate(train_df, f"{output_dir}/{CANDIDATE}"),
        }
        comparison.write(
            _compare_models(models, train_df.count(), labelled_df.filter(is_holdout)), 0
        )

    promoted_weights = (
        comparison.read()
        .filter(f"chosen AND model = '{CANDIDATE}'")
        .select("intercept", *WEIGHT_COLUMNS)
        .collect()
    )
    new_entries = [
        (current_model.model_id + 1, datetime.now(UTC), *weights)
        for weights in promoted_weights
    ]
    new_registry.write(
        registry.unionByName(
            create_small_dataframe(spark, new_entries, REGISTRY_SCHEMA)
        ),
        0,
    )
    return comparison.read()
