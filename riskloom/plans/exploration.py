"""Queries for exploratory analysis of the payment history before model training."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.labels import is_fraud
from riskloom.operators import profiling
from riskloom.operators.accounts import rank_accounts, with_account_features
from riskloom.operators.audits import measure_drift
from riskloom.operators.cleaning import is_trainable, filter_scorable, filter_trainable
from riskloom.operators.features import with_balance_changes
from riskloom.operators.messages import decode_unique_payments
from riskloom.operators.sampling import in_balanced_sample
from riskloom.schema import (
    FULL_FEATURES,
    HISTORY_KEY,
    LABEL,
    OWN_FEATURES,
    RECEIVER,
    SENDER,
    SERVING_FEATURES,
)
from riskloom.sources.datasets import HISTORY, read_history, read_records

PREVIEW_ROWS = 2


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first payments in the history, ordered by id for a deterministic result."""
    return read_history(spark, data_dir).orderBy(*HISTORY_KEY).limit(PREVIEW_ROWS)


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row and column counts of the raw history table."""
    history = spark.read.parquet(f"{data_dir}/{HISTORY}")
    return history.selectExpr(
        "count(*) AS total_rows", f"{len(history.columns)} AS total_columns"
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data type and non-missing value count of each column in the raw history table."""
    return profiling.profile_columns(spark.read.parquet(f"{data_dir}/{HISTORY}"))


def class_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payments labelled as fraud."""
    return read_history(spark, data_dir).filter(is_fraud())


def class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count payments per label, most frequent first."""
    return profiling.label_counts(read_history(spark, data_dir)).orderBy(
        ["txn_count", LABEL], ascending=[False, True]
    )


def class_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report class imbalance as the count and percentage of payments per label."""
    return profiling.label_shares(read_history(spark, data_dir))


def amount_summary_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the distributions of legitimate and fraudulent amounts, with exact quartiles."""
    return profiling.summarize_amounts(read_history(spark, data_dir))


def class_feature_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean step, amount, balances and account frequencies per label."""
    means = profiling.means_by_label(read_history(spark, data_dir), OWN_FEATURES)
    return means.drop(SENDER.mean, RECEIVER.mean)


def sample_vs_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare feature means per label before and after balancing to check that the sample is representative."""
    history = read_history(spark, data_dir)
    population = filter_trainable(history)
    is_sampled = F.when(
        is_trainable(), in_balanced_sample(population, HISTORY_KEY, require_fraud=False)
    )
    return profiling.compare_sample_means(history, OWN_FEATURES, is_sampled)


def account_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all senders and all receivers by payment count."""
    return rank_accounts(read_history(spark, data_dir))


def feature_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate the numeric features with each other, to identify redundant ones, and with the label."""
    history = read_history(spark, data_dir)
    enriched = with_account_features(filter_trainable(history), history, HISTORY_KEY)
    return profiling.compute_correlations(enriched, (*FULL_FEATURES, LABEL))


def fraud_rate_by_type_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraud rate by payment type and hour of day."""
    return profiling.fraud_by_type_and_hour(read_history(spark, data_dir))


def balance_mismatch_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count balance changes that do not match the amount, and emptied sender accounts, per type and label."""
    return profiling.count_balance_mismatches(read_history(spark, data_dir))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in the serving feature distributions between the history and live messages."""
    history = with_balance_changes(filter_scorable(read_history(spark, data_dir)))
    live = with_balance_changes(
        filter_scorable(decode_unique_payments(read_records(spark, data_dir)))
    )
    return measure_drift(history, live, SERVING_FEATURES)
