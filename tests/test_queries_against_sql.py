"""Check that each query with an exact result matches its DuckDB reference SQL in columns, types and rows."""

from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pytest

from riskloom.plans import (
    exploration,
    exploration_sql,
    features,
    features_sql,
    ingest,
    ingest_sql,
    scoring,
    scoring_sql,
    streams,
    streams_sql,
)
from tests.support import assert_same_rows, run_duckdb_query

REFERENCE_SQL = {
    ingest.csv_scan_infer: ingest_sql.INFERRED_SCHEMAS,
    ingest.csv_scan_typed: ingest_sql.TYPED_LINES,
    ingest.csv_rejects: ingest_sql.REJECTED_LINES,
    ingest.csv_strict_load: ingest_sql.STRICT_LOAD_REPORT,
    ingest.publish_transactions: ingest_sql.PUBLISHED_PAYMENTS,
    ingest.payload_to_string: ingest_sql.PAYLOAD_TEXTS,
    ingest.json_decode: ingest_sql.DECODED_MESSAGES,
    ingest.clean_transactions: ingest_sql.TRAINING_REJECTION_REASONS,
    ingest.topic_offset_audit: ingest_sql.OFFSET_AUDIT,
    ingest.late_arrival_audit: ingest_sql.LATENESS_AUDIT,
    ingest.repeated_payment_audit: ingest_sql.DUPLICATE_PAYMENTS,
    exploration.preview: exploration_sql.FIRST_PAYMENTS,
    exploration.table_shape: exploration_sql.HISTORY_SHAPE,
    exploration.column_profile: exploration_sql.COLUMN_PROFILE,
    exploration.class_filter: exploration_sql.FRAUD_PAYMENTS,
    exploration.class_counts: exploration_sql.LABEL_COUNTS,
    exploration.class_share: exploration_sql.LABEL_SHARES,
    exploration.amount_summary_by_class: exploration_sql.AMOUNT_SUMMARY,
    exploration.class_feature_means: exploration_sql.MEANS_BY_LABEL,
    exploration.account_ranking: exploration_sql.ACCOUNT_RANKING,
    exploration.feature_correlation: exploration_sql.CORRELATIONS,
    exploration.fraud_rate_by_type_hour: exploration_sql.FRAUD_BY_TYPE_AND_HOUR,
    exploration.balance_mismatch_report: exploration_sql.BALANCE_MISMATCHES,
    exploration.feature_drift: exploration_sql.FEATURE_DRIFT,
    features.sender_frequency: features_sql.SENDER_FREQUENCY,
    features.receiver_frequency: features_sql.RECEIVER_FREQUENCY,
    features.sender_mean_amount: features_sql.SENDER_MEAN_AMOUNT,
    features.receiver_mean_amount: features_sql.RECEIVER_MEAN_AMOUNT,
    features.account_profiles: features_sql.ACCOUNT_PROFILES,
    features.account_profile_merge: features_sql.MERGED_PROFILES,
    features.attach_account_features: features_sql.ACCOUNT_FEATURES,
    features.attach_frequency: features_sql.ACCOUNT_FREQUENCIES,
    features.attach_mean_amount: features_sql.ACCOUNT_MEANS,
    features.balance_deltas: features_sql.BALANCE_CHANGES,
    features.assemble_features: features_sql.SERVING_VECTORS,
    features.one_hot_type: features_sql.ENCODED_TYPES,
    features.full_feature_table: features_sql.FEATURE_TABLE,
    features.time_features: features_sql.CALENDAR_FEATURES,
    features.point_in_time_features: features_sql.POINT_IN_TIME_FEATURES,
    features.trailing_window_features: features_sql.TRAILING_DAY_FEATURES,
    features.frequency_spike: features_sql.FREQUENCY_SPIKES,
    scoring.score_batch: scoring_sql.HISTORY_SCORES,
    scoring.prediction_upsert: scoring_sql.UPSERTED_PREDICTIONS,
    scoring.prediction_report: scoring_sql.PREDICTION_REPORT,
    scoring.model_accuracy: scoring_sql.MODEL_ACCURACY,
    scoring.ranking_quality: scoring_sql.RANKING_QUALITY,
    scoring.threshold_sweep: scoring_sql.THRESHOLD_SWEEP,
    scoring.score_calibration: scoring_sql.CALIBRATION,
    scoring.flag_vs_model: scoring_sql.FLAG_VS_MODEL,
    scoring.model_switch_impact: scoring_sql.MODEL_SWITCH_IMPACT,
    scoring.daily_review_queue: scoring_sql.REVIEW_QUEUE,
    scoring.alerted_receivers: scoring_sql.ALERTED_RECEIVERS,
    streams.topic_subscribe: streams_sql.RAW_MESSAGES,
    streams.raw_history_sink: streams_sql.MESSAGE_HISTORY,
    streams.message_quarantine: streams_sql.QUARANTINED_MESSAGES,
    streams.score_message_stream: streams_sql.MESSAGE_PREDICTIONS,
    streams.fraud_alerts: streams_sql.MESSAGE_ALERTS,
    streams.sink_fanout: streams_sql.RECONCILED_OUTPUTS,
    streams.restart_with_new_model: streams_sql.PREDICTIONS_BY_ACTIVE_MODEL,
    streams.csv_to_alert_report: streams_sql.ALERTS_BY_STEP,
    streams.stream_prediction_dashboard: streams_sql.HOURLY_DASHBOARD,
    streams.windowed_frequency: streams_sql.HOURLY_SENDER_COUNTS,
    streams.windowed_mean_amount: streams_sql.SLIDING_RECEIVER_MEANS,
    streams.stream_trailing_features: streams_sql.TRAILING_HOUR_FEATURES,
    streams.stream_profile_enrichment: streams_sql.ENRICHED_MESSAGES,
    streams.stream_account_profiles: streams_sql.RUNNING_PROFILES,
    streams.stream_frequency_spike: streams_sql.LIVE_SPIKES,
    streams.delayed_label_accuracy: streams_sql.ACCURACY_BY_DAY,
}


def columns(table: pa.Table) -> list[tuple[str, int]]:
    return [(field.name, field.type.id) for field in table.schema]


@pytest.fixture(scope="module")
def results(spark, request):
    """Run the selected queries concurrently, since a single query on these small tables leaves most cores idle."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    runs = [(case["query"], request.getfixturevalue(case["tables"])) for case in cases]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        run: pool.submit(lambda query, data_dir: query(spark, data_dir).toArrow(), *run)
        for run in runs
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
@pytest.mark.parametrize("tables", ["data", "awkward_data", "empty_data"])
def test_query_matches_reference_sql(results, request, tables, query):
    data_dir = request.getfixturevalue(tables)
    actual = results[query, data_dir].result()
    expected = run_duckdb_query(REFERENCE_SQL[query], data_dir)
    assert columns(actual) == columns(expected)
    assert_same_rows(actual, expected)
