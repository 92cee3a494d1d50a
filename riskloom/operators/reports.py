"""Reports and review queues over scored payments for the fraud team."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.clock import hour_start, utc_date
from riskloom.functions.labels import confusion_counts, is_alert, is_fraud, is_labelled
from riskloom.functions.numbers import sum_if, to_millionths
from riskloom.schema import LABEL

STORED_LABEL = "is_fraud"
REVIEW_QUEUE_SIZE = 20


def prediction_columns(key: Sequence[str], *extra_columns: str) -> list[Column | str]:
    """Return the columns to select from scored payments for a predictions table."""
    return [
        *key,
        "step",
        "amount",
        F.expr(f"{LABEL} AS {STORED_LABEL}"),
        *extra_columns,
        "probability",
        "prediction",
    ]


def select_predictions(
    scored: DataFrame, key: Sequence[str], *extra_columns: str
) -> DataFrame:
    """Return the payments that have a prediction, projected to the predictions table schema."""
    return scored.filter("prediction IS NOT NULL").select(
        *prediction_columns(key, *extra_columns)
    )


def summarize_predictions(predictions: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Aggregate stored predictions into row counts, amounts, alerts and confusion counts per group."""
    return predictions.groupBy(*group_by).agg(
        F.count("*").alias("scored"),
        F.sum("amount").alias("total_amount"),
        F.count_if(is_alert()).alias("alerts"),
        sum_if(is_alert(), "amount").alias("alert_amount"),
        *confusion_counts(STORED_LABEL),
        F.count_if(~is_labelled(STORED_LABEL)).alias("unlabelled"),
    )


def alerts_by_step(predictions: DataFrame, alerts: DataFrame) -> DataFrame:
    """Summarize scored payments, alerts, frauds and detected frauds per hourly step from the stored tables."""
    fraud_count = F.count_if(is_fraud(STORED_LABEL))
    prediction_stats = predictions.groupBy("step").agg(
        F.count("*").alias("scored"), fraud_count.alias("frauds")
    )
    alert_stats = alerts.groupBy(F.col("step").alias("alert_step")).agg(
        F.count("*").alias("alerts"),
        F.sum("amount").alias("alert_amount"),
        fraud_count.alias("caught"),
    )
    return (
        prediction_stats.join(alert_stats, F.expr("step <=> alert_step"), "left")
        .fillna(0, ["alerts", "alert_amount", "caught"])
        .select("step", "scored", "alerts", "alert_amount", "frauds", "caught")
    )


def hourly_dashboard(messages: DataFrame) -> DataFrame:
    """Report volume, rejections (null predictions), alerts and accuracy per UTC hour of ``msg_time``."""
    has_prediction_and_label = F.col("prediction").isNotNull() & is_labelled()
    return messages.groupBy(hour_start("msg_time").alias("hour_start")).agg(
        F.count("*").alias("messages"),
        F.expr("count_if(prediction IS NULL) AS rejected"),
        F.count_if(is_alert()).alias("alerts"),
        sum_if(is_alert(), "amount").alias("alert_amount"),
        F.count_if(has_prediction_and_label).alias("labelled"),
        F.avg(
            F.when(has_prediction_and_label, F.expr(f"int(prediction = {LABEL})"))
        ).alias("accuracy"),
    )


def build_review_queue(scored: DataFrame, size: int = REVIEW_QUEUE_SIZE) -> DataFrame:
    """Return the highest-risk payments per UTC day with their ``queue_rank``, breaking ties by ascending id.

    Spark applies the limit within every scan task first, so only a few rows per day and task are shuffled.
    """
    rank_window = Window.partitionBy("event_date").orderBy(
        to_millionths("margin").desc(), "txn_id"
    )
    return (
        scored.filter("event_time IS NOT NULL")
        .withColumn("event_date", utc_date("event_time"))
        .withColumn("queue_rank", F.row_number().over(rank_window))
        .filter(f"queue_rank <= {size}")
    )


def alerts_by_receiver(scored: DataFrame) -> DataFrame:
    """Return each alerted receiver's payment count and its alerts' count, amount, sender count and time range."""
    alert_time = F.when(is_alert(), F.col("event_time"))
    return (
        scored.filter("nameDest IS NOT NULL")
        .groupBy("nameDest")
        .agg(
            F.count("*").alias("scored"),
            F.count_if(is_alert()).alias("alerts"),
            sum_if(is_alert(), "amount").alias("alert_amount"),
            F.count_distinct(F.when(is_alert(), F.col("nameOrig"))).alias(
                "alert_senders"
            ),
            F.min(alert_time).alias("first_alert"),
            F.max(alert_time).alias("last_alert"),
        )
        .filter("alerts > 0")
    )
