"""Queries that run a streaming job over all available input and return its output table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.numbers import all_finite
from riskloom.jobs.profiles import store_profiles
from riskloom.jobs.recovery import recover_quoted_numbers
from riskloom.jobs.scoring import run_alert_pipeline
from riskloom.models.bundle import ModelBundle
from riskloom.models.registry import get_current_model, get_validity_intervals
from riskloom.operators.accounts import profiles_from_totals, totals_to_means
from riskloom.operators.messages import decode_valid_records
from riskloom.schema import (
    ACCOUNT_FEATURES,
    MESSAGE_KEY,
    PAYMENT_FIELDS,
    RECEIVER,
    SENDER,
)
from riskloom.sources.datasets import (
    read_consumer_log,
    read_csv_lines,
    read_history,
    read_records,
    read_registry,
    stream_history,
    stream_label_events,
    stream_records,
)
from riskloom.sources.sinks import ConsoleSink
from riskloom.streaming import accounts, monitoring, outcomes, windows
from riskloom.streaming.replay import replay_in_order
from riskloom.streaming.runner import StreamJob
from riskloom.streaming.scoring import (
    ALERT_THRESHOLD,
    ALERTS,
    HISTORY,
    PREDICTIONS,
    RAW,
    REJECTS,
    Route,
    get_output_table,
    run_archiver,
    run_scorer,
    replay_with_deployed_models,
    selection,
    build_table_routes,
)
from riskloom.workspace import new_run_path


def _create_job(spark: SparkSession, purpose: str) -> StreamJob:
    return StreamJob(spark, new_run_path(spark, purpose))


def _load_current_bundle(spark: SparkSession, data_dir: str) -> ModelBundle:
    return ModelBundle(get_current_model(read_registry(spark, data_dir)))


def _run_archive_job(spark: SparkSession, data_dir: str, output: str) -> DataFrame:
    job = _create_job(spark, output)
    run_archiver(
        stream_records(spark, data_dir), job, build_table_routes(job, [output])
    )
    return get_output_table(job, output).read()


def _run_scoring_job(
    spark: SparkSession,
    data_dir: str,
    outputs: Sequence[str],
    threshold: float = ALERT_THRESHOLD,
    console: bool = False,
) -> StreamJob:
    job = _create_job(spark, "scorer")
    routes = build_table_routes(job, outputs, threshold)
    if console:
        routes.append(Route(selection(PREDICTIONS), ConsoleSink()))
    run_scorer(
        stream_records(spark, data_dir),
        _load_current_bundle(spark, data_dir),
        job,
        routes,
    )
    return job


def _replay_history_in_arrival_order(
    job: StreamJob, data_dir: str, *columns: str
) -> tuple[DataFrame, StreamJob]:
    sort_columns = ["arrived_at", "txn_id"]
    return replay_in_order(
        read_history(job.spark, data_dir).select(*sort_columns, *columns),
        sort_columns,
        job,
    )


def topic_subscribe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the payments topic into a deduplicated table, preserving each message's raw bytes."""
    return _run_archive_job(spark, data_dir, RAW)


def raw_history_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all well-formed messages, including unscorable ones, to a date-partitioned history table."""
    return _run_archive_job(spark, data_dir, HISTORY).select(
        *MESSAGE_KEY, "msg_time", "event_date", *PAYMENT_FIELDS
    )


def message_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route unscorable messages to a quarantine table and return them with the rejection reason."""
    rejects = _run_archive_job(spark, data_dir, REJECTS)
    return rejects.select(
        *MESSAGE_KEY, "reason", "bad_field", F.length("msg_value").alias("value_bytes")
    )


def score_message_stream(
    spark: SparkSession, data_dir: str, *, console: bool = False
) -> DataFrame:
    """Score the message stream with the current model, storing all predictions and rejected messages.

    If ``console`` is true, also print each micro-batch of predictions.
    """
    job = _run_scoring_job(spark, data_dir, [PREDICTIONS, REJECTS], console=console)
    return get_output_table(job, PREDICTIONS).read().drop("model_id", "stored_at")


def recover_quarantined_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the stream and reprocess rejects with quoted numbers. Return all quarantined messages, recovered or not."""
    job = _run_scoring_job(spark, data_dir, [PREDICTIONS, REJECTS])
    recover_quoted_numbers(job, _load_current_bundle(spark, data_dir))
    quarantined_keys = (
        get_output_table(job, REJECTS).read_with_origin().select(*MESSAGE_KEY)
    )
    recovered = (
        get_output_table(job, PREDICTIONS).read_with_origin().filter("batch_id < 0")
    )
    return quarantined_keys.join(recovered, list(MESSAGE_KEY), "left").selectExpr(
        *MESSAGE_KEY,
        "prediction IS NOT NULL AS recovered",
        "step",
        "amount",
        "is_fraud",
        "probability",
        "prediction",
    )


def delayed_label_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the scorer's daily accuracy as labels arrive days after their payments."""
    records = stream_records(spark, data_dir)
    label_events = stream_label_events(spark, data_dir)
    model = get_current_model(read_registry(spark, data_dir))
    return (
        outcomes.track_accuracy(
            records, label_events, model, _create_job(spark, "accuracy")
        )
        .read()
        .drop("delay_micros")
    )


def fraud_alerts(
    spark: SparkSession, data_dir: str, *, threshold: float = ALERT_THRESHOLD
) -> DataFrame:
    """Emit an alert for each incoming payment whose fraud probability exceeds the threshold."""
    alerts = get_output_table(
        _run_scoring_job(spark, data_dir, [ALERTS], threshold), ALERTS
    ).read()
    return alerts.select(
        *MESSAGE_KEY,
        "msg_time",
        "step",
        "type",
        "amount",
        "nameOrig",
        "nameDest",
        "probability",
    )


def sink_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fan out one stream to the raw, predictions, alerts and rejects tables, then reconcile them."""
    return monitoring.reconcile_outputs(
        _run_scoring_job(spark, data_dir, [RAW, PREDICTIONS, ALERTS, REJECTS])
    )


def restart_with_new_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each message with the model active at its timestamp, restarting the job at every deployment."""
    job = _create_job(spark, "scorer")
    validity_intervals = get_validity_intervals(read_registry(spark, data_dir))
    replay_with_deployed_models(
        read_records(spark, data_dir),
        validity_intervals,
        job,
        build_table_routes(job, [PREDICTIONS]),
    )
    return (
        get_output_table(job, PREDICTIONS)
        .read()
        .select(*MESSAGE_KEY, "model_id", "probability", "prediction")
    )


def csv_to_alert_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end pipeline: publish CSV exports, score the messages, emit alerts and build an hourly report."""
    lines = read_csv_lines(spark, data_dir)
    return run_alert_pipeline(
        lines, _load_current_bundle(spark, data_dir), new_run_path(spark, "alert-chain")
    )


def scoring_latency_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the live scorer's topic-to-sink latency and consumer lag per partition."""
    return monitoring.compute_latency_from_log(
        read_records(spark, data_dir), read_consumer_log(spark, data_dir)
    )


def stream_prediction_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain hourly traffic, reject, alert and live accuracy metrics from the stream."""
    model = get_current_model(read_registry(spark, data_dir))
    return monitoring.maintain_dashboard(
        stream_records(spark, data_dir), model, _create_job(spark, "dashboard")
    ).read()


def windowed_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each sender's payment count over one-hour tumbling windows."""
    payments = stream_history(spark, data_dir)
    job = _create_job(spark, "windows")
    return windows.keep_windows_current(
        payments, SENDER.account, job, with_mean=False
    ).read()


def windowed_mean_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each receiver's mean amount over one-hour windows that slide every 30 minutes."""
    payments = stream_history(spark, data_dir).filter(all_finite("amount"))
    job = _create_job(spark, "windows")
    return windows.keep_windows_current(
        payments, RECEIVER.account, job, slide="30 minutes"
    ).read()


def late_data_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit each receiver's final hourly frequency and mean amount, using a two-hour watermark for late payments."""
    job = _create_job(spark, "closed-windows")
    payments, job = _replay_history_in_arrival_order(
        job, data_dir, RECEIVER.account, "event_time", "amount"
    )
    return (
        windows.append_closed_windows(payments, RECEIVER.account, job)
        .read()
        .drop("window_end")
    )


def stream_trailing_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each incoming payment with its sender's frequency and mean amount over the trailing hour."""
    job = _create_job(spark, "trailing-features")
    payments, job = _replay_history_in_arrival_order(
        job, data_dir, SENDER.account, "amount"
    )
    return accounts.append_trailing_features(payments, job).read()


def stream_profile_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store historical account profiles, then enrich each incoming message with its sender and receiver profiles."""
    job = _create_job(spark, "enrichment")
    profiles = profiles_from_totals(
        store_profiles(read_history(spark, data_dir), job.folder).read()
    )
    enriched = accounts.enrich_with_profiles(
        decode_valid_records(stream_records(spark, data_dir)), profiles, job
    )
    return enriched.read().select(*MESSAGE_KEY, *ACCOUNT_FEATURES)


def stream_account_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running sender and receiver profiles from the message stream."""
    payments = decode_valid_records(stream_records(spark, data_dir))
    return totals_to_means(
        accounts.maintain_profiles(payments, _create_job(spark, "profiles")).read(),
        "last_seen",
    )


def stream_frequency_spike(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect senders whose payment frequency on the live stream spikes above their historical baseline."""
    job = _create_job(spark, "spikes")
    baseline_path = f"{job.folder}/baseline"
    accounts.SenderBaseline.measure(read_history(spark, data_dir)).save(baseline_path)
    payments = decode_valid_records(stream_records(spark, data_dir))
    return accounts.detect_spikes(
        payments, accounts.SenderBaseline.load(spark, baseline_path), job
    ).read()
