"""Batch training and stream scoring for models with time-of-day and recent sender activity features."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.clock import DAY_SECONDS, HOUR_SECONDS, hour_of_day
from riskloom.models.fitting import fit_logistic
from riskloom.models.logistic import LogisticModel
from riskloom.operators.cleaning import filter_labelled_scorable
from riskloom.operators.encoding import FeatureSet, Vocabulary
from riskloom.operators.joins import join_with_min_partitions
from riskloom.operators.messages import validate_messages
from riskloom.operators.timeline import estimate_num_partitions, trailing_features
from riskloom.schema import (
    HISTORY_KEY,
    LABEL,
    MESSAGE_KEY,
    MONEY_FIELDS,
    PAYMENTS_TOPIC,
    SENDER,
    SERVING_FEATURES,
)
from riskloom.streaming.accounts import SenderRollingWindows
from riskloom.streaming.consumer import consume_deduplicated
from riskloom.streaming.runner import StreamJob
from riskloom.streaming.scoring import Route, write_batch_to_routes
from riskloom.workspace import materialize

LOOKBACK_SECONDS = {"1h": HOUR_SECONDS, "24h": DAY_SECONDS}
WINDOW_FEATURES = ("orig_freq_1h", "orig_freq_24h", "mean_orig_24h")

_HOUR_VOCABULARY = Vocabulary("hour_of_day", tuple(range(24)))
DAILY_FREQUENCY_FEATURE_SET = FeatureSet((*SERVING_FEATURES, "orig_freq_24h"))
FREQUENCY_FEATURE_SET = FeatureSet(
    (*SERVING_FEATURES, "orig_freq_1h", "orig_freq_24h"), _HOUR_VOCABULARY
)
BEHAVIOUR_FEATURE_SET = FeatureSet(
    (*SERVING_FEATURES, *WINDOW_FEATURES), _HOUR_VOCABULARY
)


def uses_window_features(model: LogisticModel) -> bool:
    """Return whether the model uses any rolling-window features of a sender's payments."""
    return not set(WINDOW_FEATURES).isdisjoint(model.features.numeric)


def with_behaviour_features(
    payments: DataFrame,
    key_columns: Sequence[str] = HISTORY_KEY,
    time_column: str = "event_time",
) -> DataFrame:
    """Add ``hour_of_day`` and the ``WINDOW_FEATURES``, which are computed over all input payments."""
    activity = trailing_features(
        payments, key_columns, LOOKBACK_SECONDS, time_column, [SENDER]
    ).select(*key_columns, *WINDOW_FEATURES)
    return join_with_min_partitions(
        payments.withColumn("hour_of_day", hour_of_day(time_column)),
        activity,
        key_columns,
        estimate_num_partitions(payments),
    )


def _build_training_data(history: DataFrame) -> DataFrame:
    labelled_df = filter_labelled_scorable(with_behaviour_features(history)).filter(
        "event_time IS NOT NULL"
    )
    return labelled_df.select(
        *HISTORY_KEY,
        *MONEY_FIELDS,
        LABEL,
        "event_time",
        "hour_of_day",
        *WINDOW_FEATURES
    )


def train_and_score_behaviour(history: DataFrame, train_until: datetime) -> DataFrame:
    """Fit a time-of-day and sender frequency model on payments before ``train_until``, and score the rest."""
    features_df = materialize(_build_training_data(history), "behaviour-features")
    is_train = F.col("event_time") < F.lit(train_until)
    return fit_logistic(
        features_df.filter(is_train), FREQUENCY_FEATURE_SET, balanced=True
    ).transform(features_df.filter(~is_train))


def train_behaviour(history: DataFrame, path: str) -> LogisticModel:
    """Fit and save a model on ``BEHAVIOUR_FEATURE_SET``, with balanced class weights."""
    model = fit_logistic(
        _build_training_data(history), BEHAVIOUR_FEATURE_SET, balanced=True
    )
    model.save(history.sparkSession, path)
    return model


def retrain_and_rescore(history: DataFrame, path: str) -> DataFrame:
    """Fit and save a model that uses each sender's 24-hour payment count, and rescore the full history.

    Returns every payment, with null scores for those that cannot be scored.
    """
    activity = trailing_features(
        history, HISTORY_KEY, {"24h": DAY_SECONDS}, roles=[SENDER]
    )
    activity = materialize(activity.select(*HISTORY_KEY, "orig_freq_24h"), "activity")
    features_df = join_with_min_partitions(
        history, activity, HISTORY_KEY, estimate_num_partitions(history)
    )
    model = fit_logistic(
        filter_labelled_scorable(features_df),
        DAILY_FREQUENCY_FEATURE_SET,
        balanced=True,
    )
    model.save(history.sparkSession, path)
    return model.transform(features_df)


def run_behaviour_scorer(
    records: DataFrame,
    model: LogisticModel,
    job: StreamJob,
    routes: Sequence[Route],
    topic: str = PAYMENTS_TOPIC,
) -> None:
    """Score each message once, using 1-hour and 24-hour rolling windows of its sender's payments on the topic.

    For records in ``msg_time`` order, scores match batch scoring with ``with_behaviour_features`` on all messages.
    Event time can drift slightly between partitions of a live topic. A late message, older than data in a previous
    batch, is scored with the state available when it arrives.
    """
    windows = SenderRollingWindows(job, MESSAGE_KEY, "msg_time", LOOKBACK_SECONDS)
    messages = validate_messages(records, topic, model.required_fields).withColumn(
        "hour_of_day", hour_of_day("msg_time")
    )

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        activity = windows.features(
            batch_df.filter("NOT malformed"), batch_id, strict=False
        )
        write_batch_to_routes(
            model.transform(batch_df.join(activity, list(MESSAGE_KEY), "left")),
            routes,
            batch_id,
        )

    consume_deduplicated(job, messages, messages.columns, score_batch)
