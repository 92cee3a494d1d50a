"""Model evaluation metrics. Every function takes scored payments that are labelled fraud or legitimate."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.labels import (
    confusion_counts,
    is_alert,
    is_fraud,
    is_legitimate,
)
from riskloom.functions.numbers import sum_if, to_millionths
from riskloom.operators.frames import fill_missing_keys, create_small_dataframe
from riskloom.operators.ordering import with_preceding_sums
from riskloom.schema import LABEL


def compute_confusion_metrics(scored_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute confusion matrix counts, accuracy, and fraud precision and recall per group."""
    return (
        scored_df.groupBy(*by)
        .agg(*confusion_counts())
        .selectExpr(
            "*",
            "try_divide(tp + tn, tp + fp + tn + fn) AS accuracy",
            "try_divide(tp, tp + fp) AS fraud_precision",
            "try_divide(tp, tp + fn) AS fraud_recall",
        )
    )


def accuracy_by_split(scored_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute train and test row counts and accuracy per group, plus the accuracy gap that indicates overfitting."""
    splits = ("train", "test")
    return (
        scored_df.groupBy(*by)
        .agg(
            *(
                F.expr(f"count_if(split = '{split}') AS {split}_rows")
                for split in splits
            ),
            *(
                F.expr(
                    f"avg(int(prediction = {LABEL})) FILTER (WHERE split = '{split}') AS {split}_accuracy"
                )
                for split in splits
            ),
        )
        .withColumn("gap", F.expr("train_accuracy - test_accuracy"))
    )


def log_loss(scored_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute row count, mean log loss and accuracy per group. The loss uses the margin, so it stays finite."""
    return scored_df.groupBy(*by).agg(
        F.count("*").alias("scored_rows"),
        F.expr(
            f"avg(greatest(margin, 0) - {LABEL} * margin + log1p(exp(-abs(margin)))) AS log_loss"
        ),
        F.expr(f"avg(int(prediction = {LABEL})) AS accuracy"),
    )


def sweep_thresholds(scored_df: DataFrame) -> DataFrame:
    """Compute alerts, detected fraud, precision and recall at each threshold from 1% to 99%.

    Each payment is bucketed by the highest threshold it exceeds, then the 100 buckets are summed cumulatively.
    """
    rounded_pct = "rint(probability * 100)"
    highest_exceeded = F.expr(
        f"int(greatest(if(probability > {rounded_pct} / 100, {rounded_pct}, {rounded_pct} - 1), 0))"
    )
    counts_df = scored_df.groupBy(highest_exceeded.alias("threshold_pct")).agg(
        F.count("*").alias("alerts"),
        F.count_if(is_fraud()).alias("caught"),
        sum_if(is_fraud(), "amount").alias("caught_amount"),
    )
    thresholds_df = create_small_dataframe(
        scored_df.sparkSession, ([pct] for pct in range(100)), "threshold_pct int"
    )
    cumulative_window = Window.orderBy(F.desc("threshold_pct"))
    return (
        fill_missing_keys(thresholds_df, counts_df)
        .select(
            "threshold_pct",
            *(
                F.sum(name).over(cumulative_window).alias(name)
                for name in ("alerts", "caught", "caught_amount")
            ),
            F.sum("caught").over(Window.partitionBy()).alias("frauds"),
        )
        .filter("threshold_pct > 0")
        .selectExpr(
            "* EXCEPT (frauds)",
            "try_divide(caught, alerts) AS fraud_precision",
            "try_divide(caught, frauds) AS fraud_recall",
        )
    )


def compute_ranking_metrics(scored_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute exact ROC AUC and average precision per group, comparing margins to six decimal places.

    No pairwise join is needed: each distinct score only requires the cumulative label counts of higher scores.
    """
    score_counts_df = scored_df.groupBy(
        *by, to_millionths("margin").alias("score")
    ).agg(
        F.count_if(is_fraud()).alias("frauds"),
        F.count_if(is_legitimate()).alias("legitimate"),
    )
    concordant_pairs = "legitimate * (frauds_before + frauds / 2)"
    precision = "(frauds_before + frauds) / (frauds_before + frauds + legitimate_before + legitimate)"
    return (
        with_preceding_sums(
            score_counts_df, by, [F.desc("score")], ["frauds", "legitimate"]
        )
        .groupBy(*by)
        .agg(
            F.sum("frauds").alias("frauds"),
            F.sum("legitimate").alias("legitimate"),
            F.expr(
                f"try_divide(sum({concordant_pairs}), double(sum(frauds)) * sum(legitimate)) AS roc_auc"
            ),
            F.expr(
                f"try_divide(sum(frauds * ({precision})), sum(frauds)) AS average_precision"
            ),
        )
    )


def compute_calibration(scored_df: DataFrame, num_bins: int = 10) -> DataFrame:
    """Compute the observed fraud rate, mean predicted probability and Brier score per probability bin."""
    return scored_df.groupBy(
        F.expr(f"int(least(floor({num_bins} * probability), {num_bins - 1})) AS band")
    ).agg(
        F.count("*").alias("txn_count"),
        F.count_if(is_fraud()).alias("frauds"),
        F.avg(LABEL).alias("fraud_rate"),
        F.avg("probability").alias("mean_probability"),
        F.expr(f"avg((probability - {LABEL}) * (probability - {LABEL})) AS brier"),
    )


def compare_with_upstream_flag(scored_df: DataFrame) -> DataFrame:
    """Aggregate payments and fraud for all four combinations of upstream flag and model alert."""
    counts_df = scored_df.groupBy(
        F.expr("isFlaggedFraud <=> 1 AS upstream_flag"), is_alert().alias("model_alert")
    ).agg(
        F.count("*").alias("txn_count"),
        F.count_if(is_fraud()).alias("frauds"),
        sum_if(is_fraud(), "amount").alias("fraud_amount"),
    )
    combinations = ((flag, alert) for flag in (False, True) for alert in (False, True))
    keys_df = create_small_dataframe(
        scored_df.sparkSession,
        combinations,
        "upstream_flag boolean, model_alert boolean",
    )
    return fill_missing_keys(keys_df, counts_df)


def compare_with_current_alerts(
    scored_df: DataFrame, by: Sequence[str], is_current_alert: Column
) -> DataFrame:
    """Compute the false positives and detected fraud added and lost per group, relative to the current alerts."""
    changes = {
        "added": is_alert() & ~is_current_alert,
        "lost": ~is_alert() & is_current_alert,
    }
    return scored_df.groupBy(*by).agg(
        *(
            F.count_if(change & is_legitimate()).alias(f"false_alarms_{name}")
            for name, change in changes.items()
        ),
        *(
            F.count_if(change & is_fraud()).alias(f"frauds_{name}")
            for name, change in changes.items()
        ),
        *(
            sum_if(change & is_fraud(), "amount").alias(f"fraud_amount_{name}")
            for name, change in changes.items()
        ),
    )
