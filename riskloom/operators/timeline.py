"""Point-in-time account features computed from the activity preceding each payment.

A sliding window frame would re-aggregate its rows for every payment, and would send an account with a third of
all rows to one task. Instead, time is split into blocks of the window length, so each window covers the end of one
block and the start of the next. Both parts are running totals with constant cost per payment. Nothing is subtracted,
so a very large amount causes no floating-point error after it leaves the window. Regular accounts need one shuffle,
with a partition count that scales with the number of payments. Hot accounts are pre-aggregated to one row per
timestamp and split into equal-sized ranges processed by separate tasks. The number of ranges and the parallelism of
the joins back to the payments scale in the same way.
"""

import math
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.clock import HOUR_SECONDS, epoch_hour
from riskloom.functions.numbers import finite_or_null
from riskloom.operators.joins import (
    HOT_KEY_ROWS,
    HotKeys,
    join_with_min_partitions,
    salted_lookup_join,
)
from riskloom.operators.ordering import with_preceding_maxima, with_preceding_sums
from riskloom.schema import ROLES, SENDER, Role
from riskloom.session import planned_parallelism
from riskloom.workspace import materialize

SPIKE_MIN_PAYMENTS = 5
SPIKE_FACTOR = 10

_MICROS_PER_SECOND = 1_000_000
# A task holds each payment four times per span: in two blocks, each sorted ascending and descending.
_PAYMENTS_PER_TASK = 100_000
_MEASURES = {
    "payments": "1L",
    "amounts": "bigint(amount IS NOT NULL)",
    "money": "amount",
}

# Maps each feature name suffix to its lookback in microseconds. None means unbounded.
LookbackSpans = Mapping[str, int | None]


def point_in_time_features(
    payments: DataFrame,
    row_id: Sequence[str],
    time_column: str = "event_time",
    roles: Sequence[Role] = ROLES,
    hot_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Compute frequency, mean amount and idle seconds per payment id and role from strictly earlier payments."""
    return _compute_lookback_features(
        payments, row_id, time_column, roles, {"": None}, hot_rows
    )


def trailing_features(
    payments: DataFrame,
    row_id: Sequence[str],
    spans: Mapping[str, int],
    time_column: str = "event_time",
    roles: Sequence[Role] = ROLES,
    hot_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Compute frequency and mean amount per payment id and role over each trailing span, given in seconds.

    The window start is inclusive and the end is exclusive, so payments with the same timestamp exclude each other.
    Each span's name is used as a column suffix, as in ``orig_freq_24h``.
    """
    spans_by_suffix = {
        f"_{name}": seconds * _MICROS_PER_SECOND for name, seconds in spans.items()
    }
    return _compute_lookback_features(
        payments, row_id, time_column, roles, spans_by_suffix, hot_rows
    )


def estimate_num_partitions(payments: DataFrame) -> int:
    """Return the partition count needed to keep the payments per task bounded. Triggers a count action."""
    return math.ceil(payments.count() / _PAYMENTS_PER_TASK)


def _compute_lookback_features(
    payments: DataFrame,
    row_id: Sequence[str],
    time_column: str,
    roles: Sequence[Role],
    spans: LookbackSpans,
    hot_rows: int,
) -> DataFrame:
    prepared = payments.withColumns(
        {"instant": F.unix_micros(time_column), "amount": finite_or_null("amount")}
    )
    keys = [
        key for role in roles for key in ([role.account], [role.account, "instant"])
    ]
    hot_keys = HotKeys.find_each(prepared, *keys, min_rows=hot_rows)
    num_partitions = estimate_num_partitions(payments)

    def compute_role_features(
        role: Role, hot_accounts: HotKeys, hot_timestamps: HotKeys
    ) -> DataFrame:
        events = prepared.selectExpr(
            *row_id,
            f"if(instant IS NULL, NULL, {role.account}) AS account",
            "instant",
            "amount",
        )
        if not hot_accounts:
            return _compute_regular_account_features(
                events, row_id, role, spans, num_partitions
            )
        is_hot = hot_accounts.holds(["account"]) & F.col("account").isNotNull()
        regular_features = _compute_regular_account_features(
            events.filter(~is_hot), row_id, role, spans, num_partitions
        )
        hot_events = materialize(events.filter(is_hot), "hot-payments")
        num_hot_partitions = math.ceil(
            sum(hot_accounts.estimated_rows.values()) / _PAYMENTS_PER_TASK
        )
        feature_lookup = _compute_hot_account_features(
            hot_events, role, spans, num_hot_partitions
        )
        hot_features = salted_lookup_join(
            hot_events,
            feature_lookup,
            ["account", "instant"],
            hot_timestamps,
            row_id,
            num_hot_partitions,
        )
        return regular_features.unionByName(
            hot_features.select(regular_features.columns)
        )

    role_features = map(compute_role_features, roles, hot_keys[::2], hot_keys[1::2])
    return reduce(
        lambda left, right: join_with_min_partitions(
            left, right, row_id, num_partitions
        ),
        role_features,
    )


def _with_measures(events: DataFrame) -> DataFrame:
    return events.selectExpr(
        "*", *(f"{sql} AS {name}" for name, sql in _MEASURES.items())
    )


def _explode_into_time_blocks(rows: DataFrame, span: int) -> DataFrame:
    """Emit each row in its own block and as a ``carried`` copy in the next, with its in-block offset as ``phase``.

    A row's window covers its block's original rows at a smaller offset and carried rows at an equal or larger one.
    """
    return rows.selectExpr("*", "explode(array(false, true)) AS carried").selectExpr(
        "*",
        f"pmod(instant, {span}) AS phase",
        f"instant - pmod(instant, {span}) + if(carried, {span}, 0) AS block",
        *(f"if(carried, NULL, {name}) AS own_{name}" for name in _MEASURES),
        *(f"if(carried, {name}, NULL) AS carried_{name}" for name in _MEASURES),
    )


def _combine_block_totals(
    block_totals: DataFrame, columns: Sequence[str], suffix: str
) -> DataFrame:
    total_template = (
        "zeroifnull(own_{0}_before) + zeroifnull(carried_{0}_before) AS {0}" + suffix
    )
    return block_totals.filter("NOT carried").selectExpr(
        *columns, *map(total_template.format, _MEASURES)
    )


def _totals_to_features(
    totals: DataFrame, key: Sequence[str], role: Role, spans: LookbackSpans
) -> DataFrame:
    """Derive a role's features from the measure totals per span and the previous timestamp."""
    features = []
    for suffix, span in spans.items():
        total_suffix = "_before" if span is None else suffix
        features.append(
            f"coalesce(if(account IS NULL, 0, payments{total_suffix}), 0) AS {role.freq}{suffix}"
        )
        mean = f"try_divide(money{total_suffix}, amounts{total_suffix})"
        features.append(
            f"coalesce(if(account IS NULL, 0, {mean}), 0) AS {role.mean}{suffix}"
        )
        if span is None:
            features.append(
                f"if(account IS NULL, NULL, (instant - instant_before) div {_MICROS_PER_SECOND}) AS {role.idle}"
            )
    return totals.selectExpr(*key, *features)


def _repartition_by_account(events: DataFrame, min_partitions: int) -> DataFrame:
    """Shuffle into at least ``min_partitions`` partitions. Spark would size them by compressed bytes, not sort cost."""
    if min_partitions <= 1:
        return events.repartition("account", "scatter")
    return events.repartition(
        max(min_partitions, planned_parallelism(events.sparkSession)),
        "account",
        "scatter",
    )


def _compute_regular_account_features(
    events: DataFrame,
    row_id: Sequence[str],
    role: Role,
    spans: LookbackSpans,
    num_partitions: int,
) -> DataFrame:
    # Rows with a null account or timestamp have no history, so salt them by id to avoid skew.
    salted = events.selectExpr(
        "*", f"if(account IS NULL, hash({', '.join(row_id)}), 0) AS scatter"
    )
    totals = _with_measures(_repartition_by_account(salted, num_partitions))

    def build_sum_exprs(prefix: str, window: str) -> list[str]:
        return [
            f"sum({prefix}{name}) OVER ({window}) AS {prefix}{name}_before"
            for name in _MEASURES
        ]

    # These are expanding frames, so Spark aggregates each row only once.
    preceding_frame = "RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    history_window = f"PARTITION BY account, scatter ORDER BY instant {preceding_frame}"
    block_window = "PARTITION BY account, scatter, block ORDER BY phase"
    for suffix, span in spans.items():
        if span is None:
            totals = totals.selectExpr(
                "*",
                *build_sum_exprs("", history_window),
                f"max(instant) OVER ({history_window}) AS instant_before",
            )
        else:
            sum_exprs = (
                *build_sum_exprs("own_", f"{block_window} {preceding_frame}"),
                *build_sum_exprs("carried_", f"{block_window} DESC"),
            )
            totals = _combine_block_totals(
                _explode_into_time_blocks(totals, span).selectExpr("*", *sum_exprs),
                totals.columns,
                suffix,
            )
    return _totals_to_features(totals, row_id, role, spans)


def _compute_hot_account_features(
    events: DataFrame, role: Role, spans: LookbackSpans, num_partitions: int
) -> DataFrame:
    """Compute features for hot accounts, with one row per account and timestamp."""
    key = ["account", "instant"]
    block_key = ["account", "block"]
    totals = (
        _with_measures(events)
        .groupBy(*key)
        .agg(*(F.sum(name).alias(name) for name in _MEASURES))
    )
    for suffix, span in spans.items():
        if span is None:
            totals = with_preceding_sums(
                totals, ["account"], ["instant"], list(_MEASURES), num_partitions
            )
            totals = with_preceding_maxima(
                totals, ["account"], ["instant"], ["instant"], num_partitions
            )
        else:
            own_columns, carried_columns = (
                [f"{prefix}_{name}" for name in _MEASURES]
                for prefix in ("own", "carried")
            )
            block_totals = with_preceding_sums(
                _explode_into_time_blocks(totals, span),
                block_key,
                [F.desc("phase"), F.desc("carried")],
                carried_columns,
                num_partitions,
            )
            block_totals = with_preceding_sums(
                block_totals.filter("NOT carried"),
                block_key,
                ["phase"],
                own_columns,
                num_partitions,
            )
            totals = _combine_block_totals(block_totals, totals.columns, suffix)
    return _totals_to_features(totals, key, role, spans)


def detect_frequency_spikes(
    payments: DataFrame,
    account: str = SENDER.account,
    lookback_hours: int = 24,
    factor: int = SPIKE_FACTOR,
    min_payments: int = SPIKE_MIN_PAYMENTS,
) -> DataFrame:
    """Find clock hours in which an account's payment count is at least ``factor`` times its trailing hourly average.

    The window runs over hourly counts, so even a hot account contributes at most one row per hour.
    """
    baseline_window = (
        Window.partitionBy(account).orderBy("hour").rangeBetween(-lookback_hours, -1)
    )
    return (
        payments.dropna(subset=[account, "event_time"])
        .groupBy(account, epoch_hour("event_time").alias("hour"))
        .agg(F.count("*").alias("txn_count"))
        .withColumn(
            "baseline_count", F.zeroifnull(F.sum("txn_count").over(baseline_window))
        )
        .filter(
            f"txn_count >= {min_payments} AND {lookback_hours} * txn_count >= {factor} * baseline_count"
        )
        .selectExpr(
            account,
            f"timestamp_seconds(hour * {HOUR_SECONDS}) AS hour_start",
            "txn_count",
            "baseline_count",
        )
    )
