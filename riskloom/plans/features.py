"""Queries that build account profiles and model features."""

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.clock import DAY_SECONDS
from riskloom.jobs.profiles import upsert_profiles_from_exports, store_profiles
from riskloom.jobs.training import store_feature_table
from riskloom.models.logistic import SERVING_FEATURE_SET
from riskloom.operators import timeline
from riskloom.operators.accounts import (
    build_role_profile,
    totals_to_means,
    with_account_features,
)
from riskloom.operators.cleaning import filter_scorable
from riskloom.operators.encoding import LevelTable
from riskloom.operators.features import with_balance_changes, with_calendar_features
from riskloom.operators.messages import decode_unique_payments
from riskloom.schema import (
    ACCOUNT_FEATURES,
    HISTORY_KEY,
    LABEL,
    MESSAGE_KEY,
    RECEIVER,
    SENDER,
)
from riskloom.sources.datasets import read_csv_lines, read_history, read_records
from riskloom.workspace import new_run_path


def sender_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count payments per sender."""
    return build_role_profile(read_history(spark, data_dir), SENDER).select(
        SENDER.account, SENDER.freq
    )


def receiver_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count payments per receiver."""
    return build_role_profile(read_history(spark, data_dir), RECEIVER).select(
        RECEIVER.account, RECEIVER.freq
    )


def sender_mean_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean amount per sender, ignoring non-finite values."""
    return build_role_profile(read_history(spark, data_dir), SENDER).select(
        SENDER.account, SENDER.mean
    )


def receiver_mean_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean amount per receiver, ignoring non-finite values."""
    return build_role_profile(read_history(spark, data_dir), RECEIVER).select(
        RECEIVER.account, RECEIVER.mean
    )


def account_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the payment count and mean amount of every sender and receiver for later scoring."""
    return totals_to_means(
        store_profiles(
            read_history(spark, data_dir), new_run_path(spark, "profiles")
        ).read()
    )


def account_profile_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store historical account profiles, then upsert from the CSV exports without rescanning the history."""
    profiles_dir = new_run_path(spark, "profiles")
    store_profiles(read_history(spark, data_dir), profiles_dir)
    return totals_to_means(
        upsert_profiles_from_exports(
            read_csv_lines(spark, data_dir), profiles_dir
        ).read()
    )


def attach_account_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each payment with the frequency and mean amount of its sender and receiver."""
    history = read_history(spark, data_dir)
    return with_account_features(history, history, HISTORY_KEY).select(
        *HISTORY_KEY, *ACCOUNT_FEATURES
    )


def attach_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return only the sender and receiver frequencies per payment, so the amount column can be pruned."""
    return attach_account_features(spark, data_dir).select(
        *HISTORY_KEY, SENDER.freq, RECEIVER.freq
    )


def attach_mean_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payment's amount with the mean amounts of its sender and receiver."""
    history = read_history(spark, data_dir)
    enriched = with_account_features(history, history, HISTORY_KEY)
    return enriched.select(*HISTORY_KEY, "amount", SENDER.mean, RECEIVER.mean)


def balance_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sender and receiver balance changes for each payment."""
    changes = with_balance_changes(read_history(spark, data_dir))
    return changes.select(*HISTORY_KEY, "balance_change_orig", "balance_change_dest")


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Spark ML serving feature vector (as an array) and label of each scorable payment."""
    payments = with_balance_changes(filter_scorable(read_history(spark, data_dir)))
    return payments.select(
        *HISTORY_KEY,
        vector_to_array(SERVING_FEATURE_SET.vector()).alias("features"),
        LABEL
    )


def one_hot_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the payment types found in the history and use them to one-hot encode each live message's type."""
    type_levels = LevelTable.learn(
        read_history(spark, data_dir), new_run_path(spark, "types")
    )
    messages = decode_unique_payments(read_records(spark, data_dir))
    return type_levels.encode(messages, MESSAGE_KEY).select(
        *MESSAGE_KEY, "type", "type_index", "type_flags"
    )


def full_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the numeric features, one-hot encoded type and label, excluding account names and the upstream flag."""
    return store_feature_table(
        read_history(spark, data_dir), new_run_path(spark, "feature-table")
    )


def time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each payment's hour, weekday and day number from its step."""
    return with_calendar_features(
        read_history(spark, data_dir).select(*HISTORY_KEY, "step")
    ).drop("step")


def point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute account features from earlier payments only, to prevent data leakage in training."""
    return timeline.point_in_time_features(
        read_history(spark, data_dir), HISTORY_KEY
    ).drop(RECEIVER.idle)


def trailing_window_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sender and receiver frequency and mean amount over the 24 hours before each payment."""
    return timeline.trailing_features(
        read_history(spark, data_dir), HISTORY_KEY, {"24h": DAY_SECONDS}
    )


def frequency_spike(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect hours in which a sender's payment count spikes above its baseline."""
    return timeline.detect_frequency_spikes(read_history(spark, data_dir))
