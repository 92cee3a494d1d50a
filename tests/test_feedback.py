"""Tests for the streaming feedback loops: recovery, unified history, retraining, promotion and windowed serving.

The malformed messages in this module are synthetic.
"""

import json

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.ml import PipelineModel

from riskloom.jobs import behaviour
from riskloom.jobs.history import PaymentHistory
from riskloom.jobs.promotion import retrain_and_promote
from riskloom.jobs.recovery import recover_quoted_numbers
from riskloom.models.bundle import ModelBundle
from riskloom.models.logistic import SERVING_FEATURE_SET, LogisticModel
from riskloom.operators.messages import decode_unique_payments
from riskloom.operators.sampling import MissingLabelError
from riskloom.plans import streams, training
from riskloom.plans.common_sql import FINITE_MONEY, VALID_LINES, WELL_FORMED_MESSAGES
from riskloom.plans.streams_sql import LATEST_LABELS
from riskloom.schema import (
    HISTORY_SCHEMA,
    LINE_SCHEMA,
    MESSAGE_KEY,
    RECORD_SCHEMA,
    SOURCE_KEY,
)
from riskloom.sources.datasets import (
    read_history,
    read_label_events,
    read_records,
    read_registry,
)
from riskloom.streaming.runner import StreamJob
from riskloom.streaming.scoring import (
    PREDICTIONS,
    REJECTS,
    get_output_table,
    run_scorer,
    build_table_routes,
)
from tests.support import (
    CSV_HEADER,
    Inbox,
    Stop,
    assert_same_rows,
    make_timestamp,
    make_csv_line,
    run_duckdb_query,
    export,
    make_df,
    make_payment,
    make_topic_record,
    make_registered_model,
    to_sorted_rows,
    stop_after_writing,
    make_history_row,
    write_tables,
)
from tests.test_models import (
    LABELLED_ROWS_SQL,
    DenseLogisticProblem,
    to_pandas,
    probability,
    build_serving_features,
)

AMOUNT_THRESHOLD_BUNDLE = ModelBundle(
    LogisticModel(SERVING_FEATURE_SET, -12.5, (0.125, 0.0, 0.0))
)


def test_recovers_only_numbers_valid_in_csv_exports(spark, tmp_path):
    recoverable = [
        make_payment(step="+7", amount=" 1e2 "),
        make_payment(isFraud="1", amount=100),
    ]
    recoverable += [make_payment(step=None, amount="100.")]
    unrecoverable = [
        make_payment(step="7.0"),
        make_payment(step="7", isFraud=True),
        make_payment(step="7", isFraud=1.0),
        make_payment(step=""),
    ]
    unrecoverable += [
        make_payment(amount="NaN"),
        make_payment(amount="1e999"),
        make_payment(step="7", amount=None),
        make_payment(amount="12,5"),
    ]
    unrecoverable += [
        make_payment(step="2147483648"),
        json.dumps(make_payment(step="7")).encode() + b"x",
        None,
    ]
    records = [
        make_topic_record(offset, value)
        for offset, value in enumerate([*recoverable, *unrecoverable, make_payment()])
    ]
    data_dir = write_tables(
        tmp_path, txn_messages=records * 2, scoring_models=[make_registered_model(1)]
    )
    actual = [
        row[2:]
        for row in streams.recover_quarantined_messages(spark, data_dir)
        .orderBy("msg_offset")
        .collect()
    ]
    assert actual[:3] == [
        (True, 7, 100.0, 0, 0.5, 0.0),
        (True, 1, 100.0, 1, 0.5, 0.0),
        (True, None, 100.0, 0, 0.5, 0.0),
    ]
    assert actual[3:] == [(False, *[None] * 5)] * len(unrecoverable)


def test_recovery_is_resumable_and_idempotent_between_scorer_runs(spark, tmp_path):
    job = StreamJob(spark, str(tmp_path / "job"))
    topic = Inbox(spark, tmp_path / "topic", RECORD_SCHEMA)
    routes = build_table_routes(job, [PREDICTIONS, REJECTS])
    run_scorer(
        topic.deliver(
            [make_topic_record(1, make_payment(step="1")), make_topic_record(2, b"{")]
        ),
        AMOUNT_THRESHOLD_BUNDLE,
        job,
        routes,
    )
    with stop_after_writing(PREDICTIONS), pytest.raises(Stop):
        recover_quoted_numbers(job, AMOUNT_THRESHOLD_BUNDLE)
    run_scorer(
        topic.deliver(
            [
                make_topic_record(3, make_payment()),
                make_topic_record(4, make_payment(amount="5")),
            ]
        ),
        AMOUNT_THRESHOLD_BUNDLE,
        job,
        routes,
    )
    for _ in range(2):
        recover_quoted_numbers(job, AMOUNT_THRESHOLD_BUNDLE)
    assert to_sorted_rows(
        get_output_table(job, PREDICTIONS).read().select("msg_offset")
    ) == [(1,), (3,), (4,)]
    assert to_sorted_rows(
        get_output_table(job, REJECTS).read().select("msg_offset", "msg_value")
    ) == [(2, b"{")]


def test_unified_history_preserves_rows_and_ids_across_failures_and_replays(
    spark, tmp_path
):
    history = PaymentHistory(spark, str(tmp_path / "store"))
    topic = Inbox(spark, tmp_path / "topic", RECORD_SCHEMA)
    lines_df = make_df(
        spark,
        export(
            1, CSV_HEADER, make_csv_line(), make_csv_line(), make_csv_line(step="x")
        ),
        LINE_SCHEMA,
    )
    history.load_exports(lines_df)
    with stop_after_writing("source=topic"), pytest.raises(
        StreamingQueryException, match="Stop"
    ):
        history.load_messages(
            topic.deliver(
                [
                    make_topic_record(1, make_payment()),
                    make_topic_record(2, make_payment(step=None)),
                    make_topic_record(3, b"[]"),
                ]
            )
        )
    rows_before_replay = to_sorted_rows(history.read())
    history.load_exports(lines_df)
    history.load_messages(
        topic.deliver(
            [
                make_topic_record(1, make_payment()),
                make_topic_record(0, make_payment(step=26)),
            ]
        )
    )

    assert set(rows_before_replay) < set(to_sorted_rows(history.read()))
    txn_ids = {row[:3]: row.txn_id for row in history.read().collect()}
    assert txn_ids == {
        ("csv", 1, 2): 1,
        ("csv", 1, 3): 2,
        ("topic", 0, 1): -1,
        ("topic", 0, 2): -2,
        ("topic", 0, 0): -3,
    }
    parquet_df = spark.read.parquet(history.path).select(*HISTORY_SCHEMA.names)
    assert (
        parquet_df.schema == HISTORY_SCHEMA
        and parquet_df.where("arrived_at IS NOT NULL").count() == 5
    )
    assert spark.read.parquet(str(tmp_path / "store/consumer/rejects")).count() == 1


def build_window_mask(pdf: pd.DataFrame, times: pd.Series, window_size) -> np.ndarray:
    """Return a boolean matrix where [i, j] is True if payment j is in payment i's per-sender lookback window."""
    time_deltas = times.values[:, None] - times.values
    same_sender = (
        pdf.nameOrig.values[:, None] == pdf.nameOrig.values
    ) & pdf.nameOrig.notna().values
    return same_sender & (time_deltas > 0 * window_size) & (time_deltas <= window_size)


def test_retraining_from_stored_history_matches_reference_scores(spark, small_data):
    sql = f"""
        SELECT 'csv' AS source, file_id AS source_id, line_no AS source_pos,
               * REPLACE (nullif(nameOrig, '') AS nameOrig)
        FROM {VALID_LINES} UNION ALL BY NAME
        SELECT 'topic' AS source, msg_partition AS source_id, msg_offset AS source_pos, * FROM {WELL_FORMED_MESSAGES}"""
    scored_pdf = to_pandas(training.retrain_from_stored_history(spark, small_data))
    pdf = (
        run_duckdb_query(sql, small_data)
        .to_pandas()
        .merge(scored_pdf, on=list(SOURCE_KEY), how="outer")
    )
    assert len(pdf) == len(scored_pdf) == pdf.txn_id.nunique()
    assert (
        list(pdf.orig_freq_24h)
        == list(build_window_mask(pdf, pdf.step, 24).sum(axis=1))
        and pdf.orig_freq_24h.any()
    )

    inputs = build_serving_features(pdf, pdf.orig_freq_24h)
    is_scorable = np.isfinite(inputs).all(axis=1)
    is_trainable = is_scorable & pdf.isFraud.isin([0, 1])
    reference_weights = DenseLogisticProblem(
        inputs[is_trainable], pdf.isFraud.values[is_trainable], balanced=True
    ).minimum()
    assert pdf.probability[is_scorable].values == pytest.approx(
        probability(inputs[is_scorable] @ reference_weights), abs=1e-6
    )
    assert pdf.probability[~is_scorable].isna().all()


def build_behaviour_features(pdf: pd.DataFrame, times: pd.Series) -> np.ndarray:
    hour_mask, day_mask = (
        build_window_mask(pdf, times, np.timedelta64(window_hours, "h"))
        for window_hours in (1, 24)
    )
    is_finite = np.isfinite(pdf.amount.values)
    mean_amount = (
        day_mask
        @ np.where(is_finite, pdf.amount, 0)
        / np.maximum((day_mask & is_finite).sum(axis=1), 1)
    )
    hour_of_day = times.dt.tz_convert("UTC").dt.hour
    return build_serving_features(
        pdf,
        hour_mask.sum(axis=1),
        day_mask.sum(axis=1),
        mean_amount,
        *(hour_of_day == hour for hour in range(24)),
    )


def test_stream_scoring_with_window_features_matches_reference_scores(
    spark, small_data
):
    history_pdf = run_duckdb_query(
        "SELECT * FROM txn_history WHERE event_time IS NOT NULL", small_data
    ).to_pandas()
    inputs = build_behaviour_features(history_pdf, history_pdf.event_time)
    is_trainable = np.isfinite(inputs).all(axis=1) & history_pdf.isFraud.isin([0, 1])
    reference_weights = DenseLogisticProblem(
        inputs[is_trainable], history_pdf.isFraud.values[is_trainable], balanced=True
    ).minimum()

    predictions_df = training.serve_behaviour_model(spark, small_data)
    pdf = (
        run_duckdb_query(f"SELECT * FROM {WELL_FORMED_MESSAGES}", small_data)
        .to_pandas()
        .merge(to_pandas(predictions_df), how="outer")
    )
    inputs = build_behaviour_features(pdf, pdf.msg_time)
    is_scorable = np.isfinite(inputs).all(axis=1)
    assert (
        predictions_df.count() == is_scorable.sum()
        and len({path.split("/")[-2] for path in predictions_df.inputFiles()}) >= 3
    )
    assert pdf[list(behaviour.WINDOW_FEATURES)].values[is_scorable] == pytest.approx(
        inputs[is_scorable, 4:7]
    )
    assert pdf.probability[is_scorable].values == pytest.approx(
        probability(inputs[is_scorable] @ reference_weights), abs=1e-6
    )


def test_stream_scores_match_batch_scores_after_restart(spark, awkward_data, tmp_path):
    hour_weights = np.linspace(-1, 1, 24).tolist()
    model = LogisticModel(
        behaviour.BEHAVIOUR_FEATURE_SET,
        -1.0,
        (0.0, 0.0, 0.0, 0.3, -0.02, 0.001, *hour_weights),
    )
    job = StreamJob(spark, str(tmp_path / "job"))
    topic = Inbox(spark, tmp_path / "topic", RECORD_SCHEMA)
    records = (
        pq.read_table(f"{awkward_data}/txn_messages.parquet")
        .sort_by("msg_time")
        .to_pylist()
    )
    with stop_after_writing("recent_payments"), pytest.raises(
        StreamingQueryException, match="Stop"
    ):
        behaviour.run_behaviour_scorer(
            topic.deliver(records[:300]),
            model,
            job,
            build_table_routes(job, [PREDICTIONS]),
        )
    behaviour.run_behaviour_scorer(
        topic.deliver(records[250:]), model, job, build_table_routes(job, [PREDICTIONS])
    )

    payments_df = decode_unique_payments(read_records(spark, awkward_data))
    payments_df = behaviour.with_behaviour_features(
        payments_df, MESSAGE_KEY, "msg_time"
    )
    expected_df = (
        model.transform(payments_df).select(*MESSAGE_KEY, "probability").dropna()
    )
    assert_same_rows(
        get_output_table(job, PREDICTIONS).read().select(*expected_df.columns),
        expected_df,
    )


def test_better_candidate_is_promoted_exactly_once(spark, small_data, tmp_path):
    def run_promotion(registry_df, run_name, hold_out_from=training.HOLD_OUT_FROM):
        messages_df = decode_unique_payments(read_records(spark, small_data))
        label_events_df = read_label_events(spark, small_data)
        history_df = read_history(spark, small_data)
        comparison_df = retrain_and_promote(
            history_df,
            messages_df,
            label_events_df,
            registry_df,
            hold_out_from,
            str(tmp_path / run_name),
        )
        updated_registry_df = spark.read.parquet(
            str(tmp_path / run_name / "registry")
        ).drop("batch_id")
        return {row.model: row for row in comparison_df.collect()}, updated_registry_df

    baseline_registry_df = read_registry(
        spark, write_tables(tmp_path, scoring_models=[make_registered_model(3)])
    )
    with stop_after_writing("comparison"), pytest.raises(Stop):
        run_promotion(baseline_registry_df, "first")
    run_promotion(baseline_registry_df, "first")
    results, updated_registry_df = run_promotion(baseline_registry_df, "first")

    sql = f"""SELECT * REPLACE (verdict AS isFraud) FROM {WELL_FORMED_MESSAGES}
              JOIN {LATEST_LABELS} USING (msg_partition, msg_offset) WHERE {FINITE_MONEY}"""
    labelled_pdf = run_duckdb_query(sql, small_data).to_pandas()
    test_pdf = labelled_pdf[labelled_pdf.msg_time >= training.HOLD_OUT_FROM]
    train_pdf = pd.concat(
        [
            run_duckdb_query(LABELLED_ROWS_SQL, small_data).to_pandas(),
            labelled_pdf.drop(test_pdf.index),
        ]
    )
    reference_weights = DenseLogisticProblem(
        build_serving_features(train_pdf), train_pdf.isFraud.values, balanced=True
    ).minimum()
    expected_loss = DenseLogisticProblem(
        build_serving_features(test_pdf),
        test_pdf.isFraud.values,
        balanced=True,
        penalty=0,
    ).loss(reference_weights) / len(test_pdf)
    assert results["candidate"][1:] == pytest.approx(
        (len(train_pdf), len(test_pdf), *reference_weights, expected_loss, True),
        rel=1e-5,
    )
    assert not results["current"].chosen and to_sorted_rows(
        updated_registry_df.select("model_id")
    ) == [(3,), (4,)]
    assert PipelineModel.load(str(tmp_path / "first/candidate/spark_ml")).stages

    tied_results, unchanged_registry_df = run_promotion(updated_registry_df, "second")
    assert tied_results["current"].chosen and unchanged_registry_df.count() == 2
    empty_holdout_results, _ = run_promotion(
        baseline_registry_df, "third", make_timestamp(days=400)
    )
    assert (
        empty_holdout_results["current"].chosen,
        empty_holdout_results["candidate"].log_loss,
    ) == (True, None)


@pytest.mark.parametrize(
    "query",
    [
        training.serve_behaviour_model,
        training.retrain_and_promote,
        training.retrain_from_stored_history,
    ],
)
def test_retraining_raises_without_fraud_rows(spark, tmp_path, query):
    tables = {
        "txn_history": [make_history_row(1)],
        "txn_csv_lines": export(1, CSV_HEADER, make_csv_line()),
    }
    with pytest.raises(MissingLabelError, match="no usable fraud rows"):
        query(
            spark,
            write_tables(tmp_path, **tables, scoring_models=[make_registered_model(1)]),
        )
