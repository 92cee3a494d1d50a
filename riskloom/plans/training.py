"""Queries that fit, compare and serve models."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from riskloom.jobs import behaviour, promotion, training
from riskloom.jobs.history import PaymentHistory
from riskloom.models import experiments
from riskloom.models.bundle import ModelBundle
from riskloom.models.fitting import fit_logistic
from riskloom.models.logistic import (
    SERVING_FEATURE_SET,
    LogisticModel,
    score_with_margins,
)
from riskloom.models.registry import get_current_model
from riskloom.operators.cleaning import (
    filter_labelled_scorable,
    filter_scorable,
    filter_trainable,
)
from riskloom.operators.encoding import FeatureSet
from riskloom.operators.evaluation import log_loss
from riskloom.operators.messages import decode_unique_payments
from riskloom.operators.reports import STORED_LABEL, prediction_columns
from riskloom.operators.sampling import balance_labels, with_split
from riskloom.schema import (
    HISTORY_KEY,
    LABEL,
    LINE_KEY,
    MESSAGE_KEY,
    MONEY_FIELDS,
    RECEIVER,
    SENDER,
    SOURCE_KEY,
)
from riskloom.sources.datasets import (
    read_csv_lines,
    read_history,
    read_label_events,
    read_records,
    read_registry,
    stream_records,
)
from riskloom.streaming.replay import replay_in_order
from riskloom.streaming.runner import StreamJob
from riskloom.streaming.scoring import (
    PREDICTIONS,
    REJECTS,
    Route,
    get_output_table,
    run_scorer,
    selection,
    build_table_routes,
)
from riskloom.workspace import materialize, new_run_path

BEHAVIOUR_TRAIN_UNTIL = datetime(2024, 1, 25, tzinfo=UTC)
HOLD_OUT_FROM = datetime(2024, 2, 5, tzinfo=UTC)


def _score_stream_with_saved_model(
    spark: SparkSession, data_dir: str, model_path: str
) -> DataFrame:
    job = StreamJob(spark, new_run_path(spark, "scorer"))
    bundle = ModelBundle.load(spark, model_path)
    run_scorer(
        stream_records(spark, data_dir),
        bundle,
        job,
        build_table_routes(job, [PREDICTIONS, REJECTS]),
    )
    return (
        get_output_table(job, PREDICTIONS)
        .read()
        .select(*MESSAGE_KEY, STORED_LABEL, "probability", "prediction")
    )


def train_fraud_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the full-feature model from the CSV exports, and return its train and test scores."""
    run = training.train_from_exports(
        read_csv_lines(spark, data_dir), new_run_path(spark, "model")
    )
    return run.scored.select(*LINE_KEY, LABEL, "split", "probability", "prediction")


def train_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the three-feature model on the full labelled history, and return its weights."""
    model = fit_logistic(
        filter_labelled_scorable(read_history(spark, data_dir)), SERVING_FEATURE_SET
    )
    model.save(spark, new_run_path(spark, "model"))
    return model.terms(spark)


def train_weighted_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the full-feature model on all labelled payments, using class weights instead of sampling."""
    return training.train_weighted_model(
        read_history(spark, data_dir), new_run_path(spark, "model")
    ).terms(spark)


def train_and_serve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the three-feature model on the history, save and reload it, and score the message stream."""
    model_path = new_run_path(spark, "model")
    training.train_serving_model(read_history(spark, data_dir), model_path)
    return _score_stream_with_saved_model(spark, data_dir, model_path)


def serve_full_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the full-feature model, then score the stream with its saved weights, payment types and profiles."""
    model_path = new_run_path(spark, "model")
    training.train_full_model(read_history(spark, data_dir), model_path)
    return _score_stream_with_saved_model(spark, data_dir, model_path)


def train_test_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare train and test accuracy for three feature sets: full, without account means, and serving."""
    split_df = training.balanced_split(read_history(spark, data_dir))
    full_set = training.build_full_feature_set(split_df)
    non_mean_cols = tuple(
        name for name in full_set.numeric if name not in (SENDER.mean, RECEIVER.mean)
    )
    feature_sets = {
        "full": full_set,
        "no_means": FeatureSet(non_mean_cols, full_set.category),
        "serving": SERVING_FEATURE_SET,
    }
    return experiments.evaluate_feature_sets(split_df, feature_sets)


def feature_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the holdout loss of the full model with each feature removed in turn."""
    split_df = training.balanced_split(read_history(spark, data_dir))
    return experiments.run_feature_ablation(
        split_df, training.build_full_feature_set(split_df)
    )


def recalibrate_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recalibrate the current model to the actual fraud rate, save it, and return the holdout loss before and after."""
    current_model = get_current_model(read_registry(spark, data_dir))
    split_df = with_split(filter_scorable(read_history(spark, data_dir)), HISTORY_KEY)
    recalibrated_model = experiments.recalibrate(
        current_model, split_df.filter("split = 'train'")
    )
    recalibrated_model.save(spark, new_run_path(spark, "model"))
    margins = {
        "current": current_model.margin(),
        "recalibrated": recalibrated_model.margin(),
    }
    return log_loss(
        score_with_margins(split_df.filter("split = 'test'"), margins, "model"),
        ["model"],
    )


def cross_validate_penalty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate the regularization strength on a balanced sample, and save the best model."""
    balanced_df = balance_labels(
        filter_trainable(read_history(spark, data_dir)), HISTORY_KEY
    )
    train_df = materialize(
        balanced_df.select(*HISTORY_KEY, *MONEY_FIELDS, LABEL), "balanced"
    )
    results_df, best_model = experiments.tune_penalty(
        train_df, SERVING_FEATURE_SET, HISTORY_KEY
    )
    best_model.save(spark, new_run_path(spark, "model"))
    return results_df


def compare_classifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare logistic regression, random forest and gradient-boosted trees on the same balanced split."""
    split_df = training.balanced_split(read_history(spark, data_dir))
    return experiments.compare_model_types(
        split_df, training.build_full_feature_set(split_df)
    )


def rolling_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a weekly expanding-window backtest at the original class ratio."""
    return experiments.backtest_by_week(
        filter_labelled_scorable(read_history(spark, data_dir))
    )


def train_behaviour_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train with time-of-day and recent sender activity features up to the cutoff, and score later payments."""
    scored_df = behaviour.train_and_score_behaviour(
        read_history(spark, data_dir), BEHAVIOUR_TRAIN_UNTIL
    )
    return scored_df.select(*HISTORY_KEY, LABEL, "probability", "prediction")


def serve_behaviour_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the history with recent sender activity features, and score the topic with the reloaded model."""
    model_path = new_run_path(spark, "model")
    behaviour.train_behaviour(read_history(spark, data_dir), model_path)
    job = StreamJob(spark, new_run_path(spark, "scorer"))
    records_df, job = replay_in_order(
        read_records(spark, data_dir), ["msg_time", *MESSAGE_KEY], job
    )
    output_spec = selection(PREDICTIONS)._replace(
        columns=prediction_columns(MESSAGE_KEY, *behaviour.WINDOW_FEATURES)
    )
    routes = [
        Route(output_spec, predictions_table := get_output_table(job, PREDICTIONS)),
        *build_table_routes(job, [REJECTS]),
    ]
    behaviour.run_behaviour_scorer(
        records_df, LogisticModel.load(spark, model_path), job, routes
    )
    return predictions_table.read().select(
        *MESSAGE_KEY, *behaviour.WINDOW_FEATURES, "probability", "prediction"
    )


def retrain_and_promote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain with labelled live payments, and promote the result if it beats the current model on a recent holdout."""
    return promotion.retrain_and_promote(
        read_history(spark, data_dir),
        decode_unique_payments(read_records(spark, data_dir)),
        read_label_events(spark, data_dir),
        read_registry(spark, data_dir),
        HOLD_OUT_FROM,
        new_run_path(spark, "promotion"),
    )


def retrain_from_stored_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load CSV exports and live messages into one history table, retrain with lookback features and rescore it."""
    history = PaymentHistory(spark, new_run_path(spark, "history"))
    history.load_exports(read_csv_lines(spark, data_dir))
    history.load_messages(stream_records(spark, data_dir))
    scored_df = behaviour.retrain_and_rescore(
        history.read(), new_run_path(spark, "model")
    )
    return scored_df.select(
        *SOURCE_KEY, *HISTORY_KEY, "event_time", "orig_freq_24h", "probability"
    )
