"""Queries that score the history with the registered models and evaluate the scores."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.clock import utc_date
from riskloom.jobs.scoring import score_history, upsert_scores
from riskloom.models.bundle import ModelBundle
from riskloom.models.registry import (
    get_current_model,
    get_first_model,
    score_with_all_models,
)
from riskloom.operators import evaluation, reports
from riskloom.operators.cleaning import filter_labelled_scorable, filter_scorable
from riskloom.schema import HISTORY_KEY
from riskloom.sources.datasets import read_history, read_registry
from riskloom.workspace import new_run_path, materialize_parquet

FIRST_LOAD_UNTIL = datetime(2024, 1, 22, tzinfo=UTC)
RESCORE_FROM = datetime(2024, 1, 15, tzinfo=UTC)


def _score_labelled_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_current_model(read_registry(spark, data_dir)).transform(
        filter_labelled_scorable(read_history(spark, data_dir))
    )


def _score_labelled_history_per_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return score_with_all_models(
        filter_labelled_scorable(read_history(spark, data_dir)),
        read_registry(spark, data_dir),
    )


def _fill_missing_models(
    metrics: DataFrame, data_dir: str, count_columns: list[str]
) -> DataFrame:
    """Add a row with zero counts and null ratios for each registered model that has no evaluation data."""
    models = read_registry(metrics.sparkSession, data_dir).select("model_id")
    return models.join(metrics, "model_id", "left").fillna(0, count_columns)


def score_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the full history with the current model, quarantining unscorable payments."""
    bundle = ModelBundle(get_current_model(read_registry(spark, data_dir)))
    scored = score_history(
        read_history(spark, data_dir), bundle, new_run_path(spark, "scores")
    )
    return reports.select_predictions(
        scored, HISTORY_KEY, "balance_change_orig", "balance_change_dest"
    )


def prediction_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the first model's scores for older payments, then upsert the current model's scores for recent ones."""
    history = read_history(spark, data_dir)
    registry = read_registry(spark, data_dir)
    first_bundle = ModelBundle(get_first_model(registry))
    current_bundle = ModelBundle(get_current_model(registry))
    scores_dir = new_run_path(spark, "scores")
    upsert_scores(
        history.filter(F.col("arrived_at") < FIRST_LOAD_UNTIL), first_bundle, scores_dir
    )
    return upsert_scores(
        history.filter(F.col("arrived_at") >= RESCORE_FROM), current_bundle, scores_dir
    ).read()


def prediction_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the predictions for the history, and report volume, alerts and errors per day and type."""
    scored = get_current_model(read_registry(spark, data_dir)).transform(
        read_history(spark, data_dir)
    )
    with_date = scored.withColumn("event_date", utc_date("event_time"))
    group_columns = ["event_date", "type"]
    predictions = materialize_parquet(
        reports.select_predictions(with_date, HISTORY_KEY, *group_columns),
        new_run_path(spark, "predictions"),
    )
    return reports.summarize_predictions(predictions, group_columns)


def model_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy, precision and recall for each registered model on the original class distribution."""
    metrics = evaluation.compute_confusion_metrics(
        _score_labelled_history_per_model(spark, data_dir), ["model_id"]
    )
    return _fill_missing_models(metrics, data_dir, ["tp", "fp", "tn", "fn"])


def ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact ROC AUC and average precision for each registered model."""
    metrics = evaluation.compute_ranking_metrics(
        _score_labelled_history_per_model(spark, data_dir), ["model_id"]
    )
    return _fill_missing_models(metrics, data_dir, ["frauds", "legitimate"])


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report alert volume and detected fraud at each alert threshold from 1% to 99%."""
    return evaluation.sweep_thresholds(_score_labelled_history(spark, data_dir))


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted probability with observed fraud rate. A model fitted on balanced classes overstates risk."""
    return evaluation.compute_calibration(_score_labelled_history(spark, data_dir))


def flag_vs_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report fraud detected by the model only, the upstream flag only, both, or neither."""
    return evaluation.compare_with_upstream_flag(
        _score_labelled_history(spark, data_dir)
    )


def model_switch_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how alerts would change if each registered model replaced the current one, as in a rollback."""
    is_current_alert = get_current_model(read_registry(spark, data_dir)).margin() > 0
    return evaluation.compare_with_current_alerts(
        _score_labelled_history_per_model(spark, data_dir),
        ["model_id"],
        is_current_alert,
    )


def daily_review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 highest-risk payments per day for fraud review, each with its top contributing feature."""
    model = get_current_model(read_registry(spark, data_dir))
    queue = reports.build_review_queue(
        model.transform(filter_scorable(read_history(spark, data_dir)))
    )
    return queue.withColumn("top_feature", model.top_feature()).select(
        "event_date",
        "queue_rank",
        "txn_id",
        "nameOrig",
        "nameDest",
        "amount",
        "margin",
        "top_feature",
    )


def alerted_receivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate alerts by receiver to identify accounts that accumulate suspicious funds."""
    model = get_current_model(read_registry(spark, data_dir))
    return reports.alerts_by_receiver(
        model.transform(filter_scorable(read_history(spark, data_dir)))
    )
