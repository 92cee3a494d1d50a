"""Tests that approximate results stay within their documented error bounds."""

import math

import numpy as np
import pytest

from riskloom.operators.sketches import (
    FrequencySketch,
    approximate_quantiles,
    find_heavy_hitter_accounts,
)
from riskloom.plans import estimates
from riskloom.plans.common_sql import SCORED_HISTORY, WELL_FORMED_MESSAGES, to_utc
from riskloom.plans.features_sql import ACCOUNT_PROFILES, RECEIVER_FREQUENCY
from tests.support import run_duckdb_query, to_sorted_rows


@pytest.fixture(params=["data", "awkward_data", "empty_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_rank_within(values, estimate, quantile, rank_error):
    values = np.asarray(values)
    assert (values < estimate).sum() <= (quantile + rank_error) * len(values) + 1
    assert (values <= estimate).sum() >= (quantile - rank_error) * len(values) - 1


def test_amount_quantiles(spark, data_dir):
    sql = """SELECT isFraud, type, list(amount) FROM txn_history
             WHERE isFraud IN (0, 1) AND isfinite(amount) GROUP BY isFraud, type"""
    groups = {
        (label, txn_type): amounts
        for label, txn_type, amounts in to_sorted_rows(run_duckdb_query(sql, data_dir))
    }
    actual = estimates.approx_amount_quantiles(spark, data_dir).collect()
    assert len({row[:3] for row in actual}) == len(actual) == 4 * len(groups)
    for label, txn_type, pct, amount_count, amount in actual:
        assert amount_count == len(groups[label, txn_type])
        assert_rank_within(groups[label, txn_type], amount, pct / 100, 0.001)


def test_quantiles_stay_accurate_beyond_sketch_capacity(spark):
    df = spark.range(0, 3_000_000, numPartitions=12).selectExpr(
        "double(id * 7919 % 3000000) AS value"
    )
    quantiles_df = approximate_quantiles(
        df, [], "value", {pct: pct / 100 for pct in range(1, 100)}, "pct", 0.0002
    )
    assert all(
        abs(row.value / 3_000_000 - row.pct / 100) <= 0.0002
        for row in quantiles_df.collect()
    )


def test_alert_budgets(spark, data_dir):
    margins = run_duckdb_query(f"SELECT margin FROM {SCORED_HISTORY}", data_dir)[
        "margin"
    ].to_pylist()
    actual = sorted(estimates.alert_budget_threshold(spark, data_dir).collect())
    assert [row[:2] for row in actual] == [
        (budget, len(margins)) for budget in (1, 10, 50)
    ]
    for budget, _, cutoff in actual:
        if margins:
            assert_rank_within(margins, cutoff, 1 - budget / 1000, 0.0002)
        else:
            assert cutoff is None


def test_active_accounts(spark, data_dir):
    sql = f"""
        WITH dated AS (SELECT *, {to_utc("event_time")}::DATE AS day FROM txn_history WHERE event_time IS NOT NULL)
        SELECT today, count(*) FILTER (day = today), count(DISTINCT nameOrig) FILTER (day = today),
               count(DISTINCT nameDest) FILTER (day = today), count(DISTINCT nameOrig), count(DISTINCT nameDest)
        FROM (SELECT DISTINCT day AS today FROM dated) JOIN dated ON day BETWEEN today - 6 AND today
        GROUP BY today"""
    actual = to_sorted_rows(estimates.approx_active_accounts(spark, data_dir))
    for estimated, exact in zip(
        actual, to_sorted_rows(run_duckdb_query(sql, data_dir)), strict=True
    ):
        assert estimated[:2] == exact[:2]
        assert estimated[2:] == pytest.approx(exact[2:], rel=0.04)


def test_heavy_hitter_accounts(spark, data_dir):
    sql = f"SELECT role, account, freq, sum(freq) OVER (PARTITION BY role)::BIGINT FROM ({ACCOUNT_PROFILES})"
    exact = {
        (role, account): (freq, total)
        for role, account, freq, total in to_sorted_rows(
            run_duckdb_query(sql, data_dir)
        )
    }
    actual = {
        row[:2]: row[2:]
        for row in estimates.approx_heavy_accounts(spark, data_dir).collect()
    }
    assert {
        key for key, (freq, total) in exact.items() if freq >= 0.003 * total
    } <= set(actual)
    for key, (estimate, role_rows) in actual.items():
        freq, total = exact[key]
        assert (
            role_rows == total
            and freq >= 0.002 * total
            and abs(estimate - freq) <= 0.001 * total
        )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    payments_df = spark.range(0, 1_000_000, numPartitions=12).selectExpr(
        """CASE WHEN id % 1000 < 333 THEN 'hot' WHEN id % 1000 < 336 THEN 'just'
                WHEN id % 1000 < 338 AND id > 1000 THEN 'nearly' ELSE string(id) END AS nameOrig""",
        "string(NULL) AS nameDest",
    )
    actual = {
        row.account: row.freq_estimate
        for row in find_heavy_hitter_accounts(payments_df).collect()
    }
    assert actual == {
        "hot": pytest.approx(333_000, abs=1000),
        "just": pytest.approx(3000, abs=1000),
    }


def test_receiver_frequencies(spark, data_dir):
    sql = f"""SELECT msg_partition, msg_offset, nameDest, coalesce(dest_freq, 0)
              FROM {WELL_FORMED_MESSAGES} LEFT JOIN ({RECEIVER_FREQUENCY}) USING (nameDest)"""
    max_overcount = math.ceil(
        0.0001 * run_duckdb_query("SELECT txn_id FROM txn_history", data_dir).num_rows
    )
    actual = to_sorted_rows(estimates.approx_receiver_frequency(spark, data_dir))
    for estimated, exact in zip(
        actual, to_sorted_rows(run_duckdb_query(sql, data_dir)), strict=True
    ):
        assert estimated[:3] == exact[:3]
        assert (
            exact[3]
            <= estimated[3]
            <= exact[3] + (0 if exact[2] is None else max_overcount)
        )


def test_saturated_frequency_sketch_has_fixed_size_and_never_undercounts(spark):
    df = spark.range(60_000).selectExpr("string(id % 20000) AS name")
    sketch = FrequencySketch.build(df, "name", depth=3, width=512)
    assert sketch.counters.count() == 3 * 512
    estimated = [
        row.freq
        for row in sketch.with_estimate(df.distinct(), "name", "freq").collect()
    ]
    assert (
        len(estimated) == 20_000
        and 3 <= min(estimated)
        and max(estimated) <= 3 + math.e / 512 * 60_000
    )
