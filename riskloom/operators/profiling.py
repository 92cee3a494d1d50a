"""Data profiling for payments: column statistics, class balance, distributions and feature correlations."""

import itertools
import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.clock import hour_of_day
from riskloom.functions.labels import is_fraud, is_labelled
from riskloom.functions.numbers import all_finite, finite_or_null, sum_if
from riskloom.operators.accounts import sum_account_features
from riskloom.operators.cleaning import filter_scorable
from riskloom.operators.features import with_balance_changes
from riskloom.operators.frames import create_small_dataframe
from riskloom.operators.selection import compute_order_statistics
from riskloom.schema import ACCOUNT_FEATURES, FRAUD, LABEL, LEGITIMATE
from riskloom.workspace import materialize

QUARTILES = {"p25": Fraction(1, 4), "p50": Fraction(1, 2), "p75": Fraction(3, 4)}
BALANCE_TOLERANCE = 0.005


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with its data type and its count of non-null, non-NaN values."""
    column_stats = []
    for position, (name, data_type) in enumerate(df.dtypes, start=1):
        value_sql = (
            f"nanvl(`{name}`, NULL)"
            if data_type in ("float", "double")
            else f"`{name}`"
        )
        column_stats.append(
            F.struct(
                F.lit(name).alias("column_name"),
                F.expr(f"{position} AS column_no"),
                F.expr(f"'{data_type}' AS data_type"),
                F.expr(f"count({value_sql}) AS non_null"),
            )
        )
    return df.agg(
        F.array(*column_stats).alias("columns"), F.count("*").alias("total_rows")
    ).selectExpr(
        "inline(columns)", "total_rows", f"{len(column_stats)} AS total_columns"
    )


def label_counts(payments_df: DataFrame) -> DataFrame:
    """Count rows per non-null label, including invalid label values."""
    return (
        payments_df.filter(f"{LABEL} IS NOT NULL")
        .groupBy(LABEL)
        .agg(F.count("*").alias("txn_count"))
    )


def label_shares(payments_df: DataFrame) -> DataFrame:
    """Return each label's row count, percentage of the total to one decimal place, and rank by count."""
    global_window = Window.partitionBy()
    # Compute tenths of a percent with integer arithmetic to guarantee half-up rounding.
    tenths_sql = "(2000 * txn_count + total) div (2 * total)"
    return (
        label_counts(payments_df)
        .withColumn("total", F.sum("txn_count").over(global_window))
        .select(
            LABEL,
            "txn_count",
            F.expr(f"({tenths_sql}) / 10 AS share_pct"),
            F.row_number()
            .over(global_window.orderBy(F.desc("txn_count"), LABEL))
            .alias("size_rank"),
        )
    )


def summarize_amounts(payments_df: DataFrame) -> DataFrame:
    """Summarize amounts per label: count, mean, sample standard deviation, min, max and exact interpolated quartiles.

    Quartiles use distributed selection, as Spark's exact ``percentile`` would gather a label's amounts in one task.
    """
    amounts_df = payments_df.filter(is_labelled() & all_finite("amount"))

    def get_bounding_ranks(count: int, quantile: Fraction) -> tuple[int, int]:
        position = 1 + quantile * (count - 1)
        return math.floor(position), math.ceil(position)

    counts, order_stats = compute_order_statistics(
        amounts_df,
        F.col(LABEL),
        F.col("amount"),
        lambda counts: [
            (label, rank)
            for label, count in counts.items()
            for quantile in QUARTILES.values()
            for rank in get_bounding_ranks(count, quantile)
        ],
    )

    def interpolate_quantile(label: int, quantile: Fraction) -> float:
        lower, upper = (
            order_stats[label, rank]
            for rank in get_bounding_ranks(counts[label], quantile)
        )
        return lower + float(quantile * (counts[label] - 1) % 1) * (upper - lower)

    quartiles_df = create_small_dataframe(
        payments_df.sparkSession,
        (
            (
                label,
                *(
                    interpolate_quantile(label, quantile)
                    for quantile in QUARTILES.values()
                ),
            )
            for label in counts
        ),
        f"{LABEL} int, " + ", ".join(f"{name} double" for name in QUARTILES),
    )
    return (
        amounts_df.groupBy(LABEL)
        .agg(
            F.count("*").alias("amount_count"),
            F.avg("amount").alias("mean_amount"),
            F.stddev_samp("amount").alias("std_amount"),
            F.min("amount").alias("min_amount"),
            F.max("amount").alias("max_amount"),
        )
        .join(quartiles_df, LABEL)
        .select(
            LABEL,
            "amount_count",
            "mean_amount",
            "std_amount",
            "min_amount",
            *QUARTILES,
            "max_amount",
        )
    )


def means_by_label(payments_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the mean of each column's finite values, and of each account feature, per non-null label."""
    means = (F.avg(finite_or_null(name)).alias(name) for name in columns)
    return (
        payments_df.filter(f"{LABEL} IS NOT NULL")
        .groupBy(LABEL)
        .agg(F.count("*").alias("payments"), *means)
        .join(sum_account_features(payments_df, [LABEL]), LABEL, "left")
        .fillna(0, ACCOUNT_FEATURES)
        .selectExpr(
            LABEL,
            *columns,
            *(f"{name} / payments AS {name}" for name in ACCOUNT_FEATURES),
        )
    )


def compare_sample_means(
    payments_df: DataFrame, columns: Sequence[str], is_sampled: Column
) -> DataFrame:
    """Compare the population mean with the sample mean for each label and feature.

    ``is_sampled`` is null for payments outside the population, which contribute only to the account features.
    The features are ``columns``, the account features, and an indicator for each payment type in the population.
    """
    flagged_df = payments_df.withColumn("sampled", is_sampled)
    group_key = [LABEL, "sampled"]
    type_totals = flagged_df.filter("sampled IS NOT NULL").groupBy(*group_key, "type")
    type_totals = type_totals.agg(
        F.count("*").alias("payments"), *(F.sum(name).alias(name) for name in columns)
    )
    type_totals = materialize(type_totals, "type-totals")
    sums_df = (
        type_totals.groupBy(*group_key)
        .agg(*(F.sum(name).cast("double").alias(name) for name in columns))
        .join(sum_account_features(flagged_df, group_key), group_key, "left")
        .unpivot(group_key, [*columns, *ACCOUNT_FEATURES], "feature", "total")
    )
    # Emit every payment type for both labels, with a total of zero where it does not occur.
    indicators_df = type_totals.filter("type IS NOT NULL").withColumn(
        "label", F.explode(F.lit([LEGITIMATE, FRAUD]))
    )
    indicators_df = indicators_df.selectExpr(
        "label", "sampled", "'type_' || type", f"if(label = {LABEL}, payments, 0)"
    )
    counts_df = type_totals.groupBy(LABEL).agg(
        F.sum("payments").alias("population_rows"),
        F.expr("sum(if(sampled, payments, 0)) AS sample_rows"),
    )
    return (
        sums_df.union(indicators_df)
        .groupBy(LABEL, "feature")
        .agg(
            F.zeroifnull(F.sum("total")).alias("population_total"),
            sum_if(F.col("sampled"), "total").alias("total"),
        )
        .join(F.broadcast(counts_df), LABEL)
        .selectExpr(
            LABEL,
            "feature",
            "population_total / population_rows AS population_mean",
            "sample_rows",
            "try_divide(total, sample_rows) AS sample_mean",
        )
    )


def compute_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation of each pair of finite columns, or null if either is constant.

    The pairs share plain sums of products. One ``corr`` per pair is ten times slower, because that many
    aggregation buffers exceed the code generation limits. Columns are mean-centred first to avoid catastrophic
    cancellation when values are large and variance is low.
    """
    doubles_df = materialize(
        df.selectExpr(*(f"double({name}) AS {name}" for name in columns)), "correlated"
    )
    means = doubles_df.agg(*(F.zeroifnull(F.avg(name)) for name in columns)).first()

    def comoment_sql(a: str, b: str) -> str:
        return f"(sum({a} * {b}) - sum({a}) * sum({b}) / count(*))"

    norms = {
        name: f"if(min({name}) < max({name}), sqrt({comoment_sql(name, name)}), NULL)"
        for name in columns
    }
    pairs_sql = ", ".join(
        f"struct('{a}' AS feature_a, '{b}' AS feature_b, "
        f"try_divide({comoment_sql(a, b)}, {norms[a]} * {norms[b]}) AS correlation)"
        for a, b in itertools.combinations(columns, 2)
    )
    return (
        doubles_df.withColumns(
            {
                name: F.col(name) - mean
                for name, mean in zip(columns, means, strict=True)
            }
        )
        .selectExpr(f"array({pairs_sql}) AS pairs", "count(*) AS txn_count")
        .selectExpr("inline(pairs)", "txn_count")
    )


def fraud_by_type_and_hour(payments_df: DataFrame) -> DataFrame:
    """Compute the fraud count, rate and amount per payment type and UTC hour of the day."""
    return (
        payments_df.filter(is_labelled())
        .groupBy("type", hour_of_day("event_time").alias("hour_of_day"))
        .agg(
            F.count("*").alias("txn_count"),
            F.count_if(is_fraud()).alias("frauds"),
            F.avg(LABEL).alias("fraud_rate"),
            sum_if(is_fraud() & all_finite("amount"), "amount").alias("fraud_amount"),
        )
    )


def count_balance_mismatches(
    payments_df: DataFrame, tolerance: float = BALANCE_TOLERANCE
) -> DataFrame:
    """Count balance changes that do not match the amount, and emptied origin accounts, per type and label."""

    def count_mismatches(change_col: str) -> Column:
        return F.count_if(F.abs(F.abs(change_col) - F.abs("amount")) > tolerance)

    return (
        with_balance_changes(filter_scorable(payments_df))
        .groupBy("type", LABEL)
        .agg(
            F.count("*").alias("txn_count"),
            count_mismatches("balance_change_orig").alias("orig_mismatches"),
            count_mismatches("balance_change_dest").alias("dest_mismatches"),
            F.expr("count_if(oldbalanceOrg > 0 AND newbalanceOrig = 0) AS emptied"),
        )
    )
