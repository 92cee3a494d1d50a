"""Approximate queries with stated error bounds, each using a single scan and a fixed-size sketch."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.labels import is_labelled
from riskloom.functions.numbers import all_finite
from riskloom.models.registry import get_current_model
from riskloom.operators.cleaning import filter_scorable
from riskloom.operators.frames import create_small_dataframe
from riskloom.operators.messages import decode_unique_payments
from riskloom.operators.sketches import (
    FrequencySketch,
    estimate_active_accounts,
    approximate_quantiles,
    find_heavy_hitter_accounts,
)
from riskloom.schema import LABEL, MESSAGE_KEY, RECEIVER
from riskloom.sources.datasets import read_history, read_records, read_registry

AMOUNT_PERCENTILES = (25, 50, 75, 99)
ALERT_BUDGETS_PER_MILLE = (1, 10, 50)


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the amount quartiles and 99th percentile per label and type, within 0.1% rank error."""
    amounts = read_history(spark, data_dir).filter(is_labelled() & all_finite("amount"))
    quantiles = {pct: pct / 100 for pct in AMOUNT_PERCENTILES}
    estimates = approximate_quantiles(
        amounts, [LABEL, "type"], "amount", quantiles, "pct", rank_error=0.001
    )
    return estimates.withColumnRenamed("row_count", "amount_count")


def approx_active_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct senders and receivers per day and trailing week, for sizing profiles and streaming state."""
    return estimate_active_accounts(read_history(spark, data_dir))


def approx_heavy_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find senders and receivers with at least 0.3% of all payments, without counting every account."""
    return find_heavy_hitter_accounts(read_history(spark, data_dir))


def approx_receiver_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each live message with an upper-bound estimate of its receiver's frequency in the history."""
    sketch = FrequencySketch.build(read_history(spark, data_dir), RECEIVER.account)
    messages = decode_unique_payments(read_records(spark, data_dir)).select(
        *MESSAGE_KEY, RECEIVER.account
    )
    return sketch.with_estimate(messages, RECEIVER.account, "dest_freq_estimate")


def alert_budget_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the margin thresholds for alert rates of 0.1%, 1% and 5%, within 0.02% rank error."""
    scored = get_current_model(read_registry(spark, data_dir)).transform(
        filter_scorable(read_history(spark, data_dir))
    )
    quantiles = {budget: 1 - budget / 1000 for budget in ALERT_BUDGETS_PER_MILLE}
    cutoffs = approximate_quantiles(
        scored, [], "margin", quantiles, "budget_per_mille", rank_error=0.0002
    )
    budgets = create_small_dataframe(
        spark, ([budget] for budget in quantiles), "budget_per_mille int"
    )
    return budgets.join(cutoffs, "budget_per_mille", "left").selectExpr(
        "budget_per_mille",
        "coalesce(row_count, 0) AS scored",
        "margin AS margin_cutoff",
    )
