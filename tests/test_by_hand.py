"""Tests for reports on small inputs, using hand-computed expected values rather than a reference query."""

import math

import pytest

from riskloom.operators.frames import create_small_dataframe
from riskloom.operators.profiling import compute_correlations
from riskloom.plans import exploration, ingest, scoring
from tests.support import (
    make_timestamp,
    make_payment,
    make_topic_record,
    make_registered_model,
    to_sorted_rows,
    make_history_row,
    write_tables,
)


@pytest.fixture
def five_payments(tmp_path):
    """Write a history whose valid payments have margins 2.5, 0, 0, -2.5, -5 (probabilities 92.4%, 50%, 50%, 7.6%, 0.7%)."""
    rows = [
        (120.0, 1),
        (100.0, 1),
        (100.0, 0),
        (80.0, 0),
        (60.0, 1),
        (500.0, 2),
        (math.nan, 1),
    ]
    history = [
        make_history_row(n, amount=amount, isFraud=label)
        for n, (amount, label) in enumerate(rows)
    ]
    return write_tables(
        tmp_path, txn_history=history, scoring_models=[make_registered_model(1)]
    )


def test_ranking_quality(spark, five_payments):
    auc = (2 + 1.5 + 0) / 6
    avg_precision = (1 / 1 + 2 / 3 + 3 / 5) / 3
    assert scoring.ranking_quality(spark, five_payments).first() == pytest.approx(
        (1, 3, 2, auc, avg_precision)
    )


def test_threshold_sweep(spark, five_payments):
    actual = {
        row[0]: row[1:]
        for row in scoring.threshold_sweep(spark, five_payments).collect()
    }
    assert actual == {
        **dict.fromkeys(range(1, 8), (4, 2, 220.0, 2 / 4, 2 / 3)),
        **dict.fromkeys(range(8, 50), (3, 2, 220.0, 2 / 3, 2 / 3)),
        **dict.fromkeys(range(50, 93), (1, 1, 120.0, 1.0, 1 / 3)),
        **dict.fromkeys(range(93, 100), (0, 0, 0.0, None, 0.0)),
    }


def test_feature_drift(spark, tmp_path):
    history = [make_history_row(n, amount=float(n)) for n in range(1, 11)]
    records = [
        make_topic_record(offset, make_payment(amount=amount))
        for offset, amount in enumerate([1.0, 1.5, 50.0, 50.0])
    ]
    data_dir = write_tables(
        tmp_path, txn_history=history, txn_messages=records + records[:1]
    )
    actual = {
        row[:2]: row[2:] for row in exploration.feature_drift(spark, data_dir).collect()
    }
    assert [actual["amount", bucket][:2] for bucket in range(10)] == [
        (1, 1),
        (1, 1),
        *[(1, 0)] * 7,
        (1, 2),
    ]
    assert actual["amount", 9][2] == pytest.approx(
        (3 / 14 - 2 / 20) * math.log(3 / 14 / (2 / 20))
    )
    assert [actual["balance_change_orig", bucket][:2] for bucket in range(10)] == [
        (10, 4),
        *[(0, 0)] * 9,
    ]


def test_offset_audit(spark, tmp_path):
    records = [make_topic_record(offset) for offset in (9, 3, 4, 4, 4, 11)] + [
        make_topic_record(4, topic="other")
    ]
    actual = to_sorted_rows(
        ingest.topic_offset_audit(spark, write_tables(tmp_path, txn_messages=records))
    )
    assert actual == [
        ("other", 0, 1, 1, 0, 4, 4, 0, 0, 0),
        ("transactions", 0, 6, 4, 2, 3, 11, 2, 5, 4),
    ]


def test_late_arrival_audit(spark, tmp_path):
    # Each row is (event minute, arrival minute, label). The last three are 10, 11 and 200 minutes late.
    rows = [(300, 0, 0), (0, 0, 1), (290, 1, 0), (289, 1, 1), (100, 2, 0)]
    history = [
        make_history_row(
            n,
            event_time=make_timestamp(minutes=event),
            arrived_at=make_timestamp(minutes=arrival),
            isFraud=label,
        )
        for n, (event, arrival, label) in enumerate(rows)
    ]
    actual = sorted(
        ingest.late_arrival_audit(
            spark, write_tables(tmp_path, txn_history=history)
        ).collect()
    )
    assert actual[:3] == [(1, 3, 1, 0.6), (10, 2, 1, 0.4), (60, 1, 0, 0.2)]
    assert actual[3:] == [(120, 1, 0, 0.2), (360, 0, 0, 0), (1440, 0, 0, 0)]


@pytest.mark.parametrize("level", [1e7, 1e8, 1e15])
def test_correlation_is_stable_for_large_values_with_low_variance(spark, level):
    df = create_small_dataframe(
        spark,
        [(level + a, level + b) for a, b in ((-1, -1), (0, 1), (1, 0))],
        "a double, b double",
    )
    assert compute_correlations(df, ["a", "b"]).first().correlation == pytest.approx(
        0.5
    )
