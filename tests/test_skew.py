"""Tests that force the code paths for large or skewed data on small inputs and compare with brute-force results."""

import itertools
import math
import random
import re
import statistics
from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from riskloom.jobs import behaviour
from riskloom.operators import ordering, timeline
from riskloom.operators.frames import collect_bounded, create_small_dataframe
from riskloom.operators.joins import (
    HotKeys,
    fits_broadcast,
    max_hot_keys,
    lookup_join,
    prune_to_batch_keys,
    salted_lookup_join,
)
from riskloom.operators.ordering import (
    with_preceding_maxima,
    rank_rows,
    with_preceding_sums,
)
from riskloom.operators.selection import compute_order_statistics
from riskloom.operators.timeline import point_in_time_features, trailing_features
from riskloom.plans import (
    estimates,
    exploration,
    exploration_sql,
    features,
    ingest,
    ingest_sql,
    scoring,
    scoring_sql,
)
from riskloom.plans.features_sql import TRAILING_DAY_FEATURES
from riskloom.schema import HISTORY_KEY, HISTORY_SCHEMA, ROLES, SENDER
from riskloom.sources.datasets import read_history
from riskloom.workspace import materialize
from tests.support import (
    assert_same_rows,
    make_timestamp,
    run_duckdb_query,
    get_executed_plan,
    make_df,
    to_sorted_rows,
    make_history_row,
)

pytestmark = pytest.mark.usefixtures("many_partitions")

NOTHING_HOT = 10**6
BUSIEST_HOT = 100
EVERYTHING_HOT = 1


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame where a third of the rows have key 0 and another third have a null key."""
    return spark.range(300_000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id % 5000 END AS key"
    )


@pytest.fixture
def doubles(spark):
    return spark.range(4000).selectExpr("id AS key", "id * 2 AS doubled")


def test_salted_join_distributes_hot_and_null_keys_evenly(lopsided, doubles):
    hot_keys = HotKeys.find(lopsided, ["key"])
    assert len(hot_keys.estimated_rows) == 2
    joined_df = salted_lookup_join(lopsided, doubles, ["key"], hot_keys, ["id"])
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 300_000
    assert max(partition_sizes) < 1.6 * statistics.mean(partition_sizes)
    assert joined_df.filter("NOT doubled <=> if(key < 4000, key * 2, NULL)").isEmpty()


def test_salting_is_bounded_and_correct_when_hot_keys_exceed_limit(spark, doubles):
    df = spark.range(90_000).selectExpr("id", "if(id % 3 = 0, 0, id % 5000) AS key")
    hot_keys = HotKeys.find(df, ["key"], min_rows=5)
    hot_key_limit = max_hot_keys(spark)
    assert len(hot_keys.estimated_rows) == hot_key_limit
    salt_counts = Counter(
        count
        for (count,) in df.select("key")
        .distinct()
        .select(hot_keys.salts(["key"], 10**6))
        .collect()
    )
    assert salt_counts == {64: 1, 4: hot_key_limit - 1, 1: 5000 - hot_key_limit}
    assert_same_rows(
        salted_lookup_join(df, doubles, ["key"], hot_keys, ["id"]),
        df.join(doubles, "key", "left"),
    )


def test_lookup_table_is_broadcast_only_within_size_limit(spark, lopsided, doubles):
    assert not fits_broadcast(
        spark.range(2).selectExpr("repeat('x', 600) AS text"), limit=1000
    )
    broadcast_df, shuffled_df = (
        lookup_join(lopsided, doubles, ["key"], ["id"], limit).agg(F.sum("doubled"))
        for limit in (10**6, 1000)
    )
    assert "BroadcastHashJoin" in get_executed_plan(broadcast_df)
    assert "Broadcast" not in get_executed_plan(shuffled_df)
    assert broadcast_df.collect() == shuffled_df.collect()


def test_broadcast_size_includes_nested_column_content(spark):
    nested_df = spark.range(1).selectExpr(
        "array(named_struct('words', array(repeat('x', 600), repeat('y', 600)))) AS a"
    )
    assert fits_broadcast(nested_df, limit=1400) and not fits_broadcast(
        nested_df, limit=1200
    )


def test_hot_keys_are_detected_separately_for_each_join_key(lopsided):
    assert [
        len(hot_keys.estimated_rows)
        for hot_keys in HotKeys.find_each(lopsided, ["id"], ["key"])
    ] == [0, 2]


@pytest.mark.parametrize(("keys", "limit"), [(5, 10**6), (1500, 10**6), (1500, 5000)])
def test_pruning_to_batch_keys_does_not_shuffle_lookup_table(
    spark, doubles, keys, limit
):
    lookup_df = materialize(doubles, "doubles")
    pruned_df = prune_to_batch_keys(
        lookup_df, spark.range(50_000).selectExpr(f"id % {keys} AS key"), ["key"], limit
    )
    plan = get_executed_plan(pruned_df)
    assert pruned_df.count() == keys
    assert "Exchange hashpartitioning(key" not in plan and "SortMergeJoin" not in plan
    assert ("PushedFilters: [In(key" in plan) == (keys == 5)


@pytest.mark.parametrize(
    "query",
    [
        features.one_hot_type,
        exploration.feature_drift,
        estimates.approx_receiver_frequency,
    ],
)
def test_payloads_are_decoded_before_deduplication(spark, small_data, query):
    plan_lines = get_executed_plan(query(spark, small_data)).splitlines()
    assert not [
        line
        for line in plan_lines
        if "msg_value" in line and ("Exchange" in line or "Aggregate" in line)
    ]


def test_collect_bounded_raises_above_row_limit(spark):
    with pytest.raises(ValueError, match="at most 3 things"):
        collect_bounded(spark.range(4), 3, "things")


def get_prior_payments(history, row, account, lookback_seconds=None):
    if row[account] is None or row["event_time"] is None:
        return []
    return [
        payment
        for payment in history
        if payment[account] == row[account]
        and payment["event_time"] is not None
        and payment["event_time"] < row["event_time"]
        and (
            lookback_seconds is None
            or row["event_time"] - payment["event_time"]
            <= timedelta(seconds=lookback_seconds)
        )
    ]


def compute_frequency_and_mean(payments):
    amounts = [
        payment["amount"]
        for payment in payments
        if payment["amount"] is not None and math.isfinite(payment["amount"])
    ]
    return len(payments), pytest.approx(statistics.fmean(amounts or [0]))


@pytest.mark.parametrize("hot_rows", [NOTHING_HOT, BUSIEST_HOT, EVERYTHING_HOT])
def test_trailing_features_match_brute_force(spark, awkward_data, hot_rows):
    payments_df = read_history(spark, awkward_data)
    history = payments_df.toArrow().to_pylist()
    lookbacks = {"1h": 3600, "24h": 86400}
    feature_rows = trailing_features(
        payments_df, HISTORY_KEY, lookbacks, hot_rows=hot_rows
    ).collect()
    features_by_id = {row.txn_id: row for row in feature_rows}
    assert len(feature_rows) == len(features_by_id) == len(history)
    for row, role, (name, seconds) in itertools.product(
        history, ROLES, lookbacks.items()
    ):
        features = features_by_id[row["txn_id"]]
        expected = compute_frequency_and_mean(
            get_prior_payments(history, row, role.account, seconds)
        )
        assert (
            features[f"{role.freq}_{name}"],
            features[f"{role.mean}_{name}"],
        ) == expected


@pytest.mark.parametrize("hot_rows", [NOTHING_HOT, BUSIEST_HOT, EVERYTHING_HOT])
def test_point_in_time_features_match_brute_force(spark, awkward_data, hot_rows):
    payments_df = read_history(spark, awkward_data)
    history = payments_df.toArrow().to_pylist()
    features_by_id = {
        row.txn_id: row
        for row in point_in_time_features(
            payments_df, HISTORY_KEY, hot_rows=hot_rows
        ).collect()
    }
    for row, role in itertools.product(history, ROLES):
        features, prior_payments = features_by_id[row["txn_id"]], get_prior_payments(
            history, row, role.account
        )
        idle_seconds = min(
            (
                (row["event_time"] - payment["event_time"]) // timedelta(seconds=1)
                for payment in prior_payments
            ),
            default=None,
        )
        assert (features[role.freq], features[role.mean], features[role.idle]) == (
            *compute_frequency_and_mean(prior_payments),
            idle_seconds,
        )


@pytest.mark.parametrize("hot_rows", [NOTHING_HOT, EVERYTHING_HOT])
def test_large_amount_causes_no_precision_loss_in_later_windows(spark, hot_rows):
    amounts = {0: 1e30, 5: 1e22, 90: 100_000.25, 100: 1.0}
    rows = [
        make_history_row(
            minute, amount=amount, event_time=make_timestamp(minutes=minute)
        )
        for minute, amount in amounts.items()
    ]
    payments_df = make_df(spark, rows, HISTORY_SCHEMA)
    features_df = trailing_features(
        payments_df, HISTORY_KEY, {"1h": 3600}, roles=[SENDER], hot_rows=hot_rows
    )
    assert sorted(features_df.collect()) == [
        (0, 0, 0.0),
        (5, 1, 1e30),
        (90, 0, 0.0),
        (100, 1, 100_000.25),
    ]


@pytest.fixture
def payments_per_task(monkeypatch):
    monkeypatch.setattr(timeline, "_PAYMENTS_PER_TASK", 100, raising=False)
    return 100


@pytest.mark.parametrize("size", [2000, 6000])
def test_lookback_partition_size_stays_bounded_as_input_grows(
    spark, payments_per_task, size
):
    payments_df = spark.range(size).selectExpr(
        "id AS txn_id",
        "string(id div 2) AS nameOrig",
        "1d AS amount",
        "timestamp_seconds(id) AS msg_time",
    )
    features_df = trailing_features(
        payments_df, HISTORY_KEY, behaviour.LOOKBACK_SECONDS, "msg_time", [SENDER]
    )
    rows = features_df.withColumn("task", F.spark_partition_id()).collect()
    assert sorted((row.txn_id, row.orig_freq_1h) for row in rows) == [
        (n, n % 2) for n in range(size)
    ]
    assert max(Counter(row.task for row in rows).values()) < 2 * payments_per_task


def get_account_partition_counts(df):
    return [
        int(count)
        for count in re.findall(
            r"scatter#\d+, (\d+)\), REPARTITION_BY_NUM", get_executed_plan(df)
        )
    ]


def test_training_feature_partition_count_scales_with_history_size(
    spark, small_data, payments_per_task
):
    history_df = read_history(spark, small_data)
    assert get_account_partition_counts(
        behaviour.with_behaviour_features(history_df)
    ) == [math.ceil(history_df.count() / payments_per_task)]


def test_repartitioning_both_roles_preserves_features(
    spark, small_data, payments_per_task
):
    features_df = features.trailing_window_features(spark, small_data)
    assert (
        get_account_partition_counts(features_df)
        == [math.ceil(read_history(spark, small_data).count() / payments_per_task)] * 2
    )
    assert_same_rows(features_df, run_duckdb_query(TRAILING_DAY_FEATURES, small_data))


@pytest.fixture
def merged_partitions(spark, many_partitions):
    """Enable AQE's size-based coalescing of shuffle partitions, which is Spark's default."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def make_skewed_payments(spark, size):
    """Generate one payment per second, two per sender, all to the same receiver."""
    return spark.range(size).selectExpr(
        "id AS txn_id",
        "string(id div 2) AS nameOrig",
        "'shop' AS nameDest",
        "1d AS amount",
        "timestamp_seconds(id) AS event_time",
    )


@pytest.mark.parametrize("size", [10_000, 20_000])
def test_activity_join_partition_size_stays_bounded_as_input_grows(
    spark, payments_per_task, merged_partitions, size
):
    features_df = behaviour.with_behaviour_features(make_skewed_payments(spark, size))
    rows = features_df.withColumn("task", F.spark_partition_id()).collect()
    assert sorted((row.txn_id, row.orig_freq_24h) for row in rows) == [
        (n, n % 2) for n in range(size)
    ]
    assert max(Counter(row.task for row in rows).values()) < 2 * payments_per_task


def test_role_join_and_hot_account_aggregation_use_bounded_partitions(
    spark, payments_per_task, merged_partitions, monkeypatch
):
    size, max_range_sizes = 10_000, []

    def materialize_spy(df, purpose):
        materialized_df = materialize(df, purpose)
        max_range_sizes.append(
            materialized_df.groupBy("_range").count().agg(F.max("count")).first()[0]
        )
        return materialized_df

    monkeypatch.setattr(ordering, "materialize", materialize_spy)
    features_df = trailing_features(
        make_skewed_payments(spark, size),
        HISTORY_KEY,
        {"1h": 3600},
        hot_rows=BUSIEST_HOT,
    )
    rows = features_df.withColumn("task", F.spark_partition_id()).collect()
    expected = [(n, n % 2, min(n, 3600)) for n in range(size)]
    assert (
        sorted((row.txn_id, row.orig_freq_1h, row.dest_freq_1h) for row in rows)
        == expected
    )
    assert max(Counter(row.task for row in rows).values()) < 2 * payments_per_task
    assert max(max_range_sizes) < 4 * payments_per_task


def test_ranks_and_running_aggregates_span_range_partitions(spark):
    rng = random.Random(1)
    rows = [
        (rng.choice("aab"), position, rng.randrange(-9, position + 1))
        for position in range(500)
    ]
    df = create_small_dataframe(
        spark, rng.sample(rows, len(rows)), "kind string, position int, value int"
    )
    preceding_values = {
        row: [
            value
            for kind, position, value in rows
            if kind == row[0] and position < row[1]
        ]
        for row in rows
    }

    assert set(rank_rows(df, ["kind"], ["position"], "rank").collect()) == {
        (*row, len(values) + 1) for row, values in preceding_values.items()
    }
    assert set(
        with_preceding_sums(df, ["kind"], ["position"], ["value"]).collect()
    ) == {(*row, sum(values)) for row, values in preceding_values.items()}
    assert set(
        with_preceding_maxima(df, ["kind"], ["position"], ["value"]).collect()
    ) == {(*row, max(values, default=None)) for row, values in preceding_values.items()}


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (exploration.account_ranking, exploration_sql.ACCOUNT_RANKING),
        (ingest.late_arrival_audit, ingest_sql.LATENESS_AUDIT),
        (scoring.ranking_quality, scoring_sql.RANKING_QUALITY),
    ],
    ids=["accounts", "lateness", "scores"],
)
def test_ordered_queries_are_independent_of_range_boundaries(
    spark, awkward_data, query, sql
):
    assert_same_rows(query(spark, awkward_data), run_duckdb_query(sql, awkward_data))


def test_order_statistics_match_sorting(spark):
    rng = random.Random(2)
    groups = {
        "crowded": [100 + rng.random() ** 9 * 1e-7 for _ in range(20_000)],
        "repeated": [25.0] * 7000
        + [round(rng.gauss(25, 0.2), 2) for _ in range(14_000)],
        "extreme": [
            -1.7e308,
            -1e-320,
            -0.0,
            0.0,
            5e-324,
            1e-323,
            1.7e308,
            1.71e308,
            1.72e308,
        ],
        "single": [3.0],
    }
    df = create_small_dataframe(
        spark,
        ((name, value) for name in groups for value in groups[name]),
        "name string, value double",
    )

    def get_target_ranks(sizes):
        return {
            (name, 1 + (size - 1) * i // 9)
            for name, size in sizes.items()
            for i in range(10)
        }

    sizes, values = compute_order_statistics(
        df, F.col("name"), F.col("value"), get_target_ranks
    )
    assert sizes == {name: len(group_values) for name, group_values in groups.items()}
    assert values == {
        (name, rank): sorted(groups[name])[rank - 1]
        for name, rank in get_target_ranks(sizes)
    }


def test_review_queue_applies_group_limit_before_shuffle(spark, data):
    queue_df = scoring.daily_review_queue(spark, data)
    pre_shuffle_plan = get_executed_plan(queue_df).rpartition(
        "Exchange hashpartitioning"
    )[2]
    assert "WindowGroupLimit" in pre_shuffle_plan
    assert set(Counter(day for day, *_ in to_sorted_rows(queue_df)).values()) == {20}
