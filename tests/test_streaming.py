"""Tests that streaming jobs produce the same tables regardless of micro-batch boundaries and restarts."""

import threading
from datetime import timedelta
from functools import partial
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from riskloom.jobs.scoring import run_alert_pipeline
from riskloom.models.bundle import ModelBundle
from riskloom.models.logistic import SERVING_FEATURE_SET, LogisticModel
from riskloom.models.registry import get_current_model, get_validity_intervals
from riskloom.operators.accounts import (
    account_totals,
    profiles_from_totals,
    totals_to_means,
)
from riskloom.operators.frames import create_small_dataframe
from riskloom.operators.latency import latency_by_partition
from riskloom.operators.messages import decode_valid_records
from riskloom.plans import streams, streams_sql
from riskloom.plans.common_sql import MEAN_FINITE_AMOUNT, to_utc
from riskloom.schema import (
    ACCOUNT_FEATURES,
    HISTORY_SCHEMA,
    LINE_SCHEMA,
    MESSAGE_KEY,
    RECORD_SCHEMA,
)
from riskloom.sources.datasets import read_history, read_records, read_registry
from riskloom.streaming import accounts, monitoring, scoring, windows
from riskloom.streaming.consumer import consume_deduplicated, consume_into_aggregate
from riskloom.streaming.replay import replay_in_order
from riskloom.streaming.runner import StreamJob
from tests.support import (
    CSV_HEADER,
    Inbox,
    Stop,
    assert_same_rows,
    make_timestamp,
    make_csv_line,
    run_duckdb_query,
    export,
    get_executed_plan,
    make_df,
    make_payment,
    make_topic_record,
    make_registered_model,
    to_sorted_rows,
    stop_after_writing,
    make_history_row,
    write_tables,
)

AMOUNT_THRESHOLD_BUNDLE = ModelBundle(
    LogisticModel(SERVING_FEATURE_SET, -12.5, (0.125, 0.0, 0.0))
)


@pytest.fixture
def job(spark, tmp_path):
    return StreamJob(spark, str(tmp_path / "job"))


@pytest.fixture
def topic(spark, tmp_path):
    return Inbox(spark, tmp_path / "topic", RECORD_SCHEMA)


@pytest.fixture
def feed(spark, tmp_path):
    return Inbox(spark, tmp_path / "feed", HISTORY_SCHEMA)


def run_with_restart(run, inbox, rows, table_name):
    """Process the first half of the rows, fail right after a write to the table, then restart with the rest."""
    with stop_after_writing(table_name), pytest.raises(
        StreamingQueryException, match="Stop"
    ):
        run(inbox.deliver(rows[: len(rows) // 2]))
    return run(inbox.deliver(rows[len(rows) // 2 :]))


def read_table_rows(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def test_failure_between_table_writes_causes_no_data_loss_or_duplicates(
    spark, awkward_data, job, topic
):
    bundle = ModelBundle(get_current_model(read_registry(spark, awkward_data)))

    def run(records_df):
        scoring.run_scorer(
            records_df, bundle, job, scoring.build_table_routes(job, scoring.OUTPUTS)
        )

    run_with_restart(
        run, topic, read_table_rows(awkward_data, "txn_messages"), scoring.PREDICTIONS
    )
    assert scoring.get_output_table(job, scoring.ALERTS).batch_ids() == [0, 1]
    assert_same_rows(
        monitoring.reconcile_outputs(job),
        run_duckdb_query(streams_sql.RECONCILED_OUTPUTS, awkward_data),
    )
    for output, sql in (
        (scoring.RAW, streams_sql.RAW_MESSAGES),
        (scoring.HISTORY, streams_sql.MESSAGE_HISTORY),
        (scoring.PREDICTIONS, streams_sql.MESSAGE_PREDICTIONS),
        (scoring.ALERTS, streams_sql.MESSAGE_ALERTS),
    ):
        expected = run_duckdb_query(sql, awkward_data)
        assert_same_rows(
            scoring.get_output_table(job, output).read().select(expected.column_names),
            expected,
        )


def test_failed_sink_receives_batch_on_retry_despite_recorded_offsets(job, topic):
    predictions_route, alerts_route = scoring.build_table_routes(
        job, [scoring.PREDICTIONS, scoring.ALERTS]
    )

    def run(offsets, route):
        records_df = topic.deliver(
            [
                make_topic_record(offset, make_payment(amount=500.0))
                for offset in offsets
            ]
        )
        scoring.run_scorer(
            records_df, AMOUNT_THRESHOLD_BUNDLE, job, [route, predictions_route]
        )

    def fail_write(batch_df, batch_id):
        raise Stop

    run([1], alerts_route)
    with pytest.raises(StreamingQueryException, match="Stop"):
        run([1, 2], alerts_route._replace(sink=SimpleNamespace(write=fail_write)))
    assert (
        job.table("seen_offsets").batch_ids()
        == predictions_route.sink.batch_ids()
        == [0, 1]
    )
    assert alerts_route.sink.batch_ids() == [0]
    run([2, 3], alerts_route)
    for route in (predictions_route, alerts_route):
        assert to_sorted_rows(route.sink.read().select("msg_offset")) == [
            (1,),
            (2,),
            (3,),
        ]


def test_routes_are_written_concurrently_in_stream_job_group(spark, job, topic):
    barrier, job_group_ids = threading.Barrier(2), []

    def write(batch_df, batch_id):
        barrier.wait(timeout=60)
        job_group_ids.append(spark.sparkContext.getLocalProperty("spark.jobGroup.id"))

    route = scoring.Route(
        scoring.selection(scoring.PREDICTIONS), SimpleNamespace(write=write)
    )
    scoring.run_scorer(
        topic.deliver([make_topic_record(1, make_payment())]),
        AMOUNT_THRESHOLD_BUNDLE,
        job,
        [route, route],
    )
    assert job_group_ids[0] and job_group_ids[0] == job_group_ids[1]


def test_dashboard_recovers_after_restart(spark, awkward_data, job, topic):
    model = get_current_model(read_registry(spark, awkward_data))

    def run(records_df):
        return monitoring.maintain_dashboard(records_df, model, job)

    table = run_with_restart(
        run, topic, read_table_rows(awkward_data, "txn_messages"), "dashboard"
    )
    assert_same_rows(
        table.read(), run_duckdb_query(streams_sql.HOURLY_DASHBOARD, awkward_data)
    )


def test_running_profiles_recover_after_restart(awkward_data, job, topic):
    def run(records_df):
        return accounts.maintain_profiles(decode_valid_records(records_df), job)

    table = run_with_restart(
        run, topic, read_table_rows(awkward_data, "txn_messages"), "profiles"
    )
    assert_same_rows(
        totals_to_means(table.read(), "last_seen"),
        run_duckdb_query(streams_sql.RUNNING_PROFILES, awkward_data),
    )


def test_enrichment_recovers_after_restart(spark, awkward_data, job, topic):
    profiles = profiles_from_totals(account_totals(read_history(spark, awkward_data)))

    def run(records_df):
        return accounts.enrich_with_profiles(
            decode_valid_records(records_df), profiles, job
        )

    enriched_df = run_with_restart(
        run, topic, read_table_rows(awkward_data, "txn_messages"), "enriched"
    ).read()
    expected = run_duckdb_query(streams_sql.ENRICHED_MESSAGES, awkward_data)
    assert_same_rows(enriched_df.select(*MESSAGE_KEY, *ACCOUNT_FEATURES), expected)


def test_spikes_are_detected_across_batches(spark, job, topic):
    senders_df = create_small_dataframe(
        spark, [("quiet", 6), ("busy", 7)], "nameOrig string, history_rows bigint"
    )
    names = ["quiet", "busy", "new"] * 6 + ["brief"] * 4
    records = [
        make_topic_record(offset, make_payment(nameOrig=name))
        for offset, name in enumerate(names)
    ]

    def run(records_df):
        return accounts.detect_spikes(
            decode_valid_records(records_df),
            accounts.SenderBaseline(senders_df, 10),
            job,
        )

    table = run_with_restart(run, topic, records + records[-2:], "spikes")
    assert to_sorted_rows(table.read()) == [("new", 1, 6, 0), ("quiet", 1, 6, 6)]


def test_current_windows_recover_after_restart_and_count_late_payments(
    awkward_data, job, feed
):
    history = read_table_rows(awkward_data, "txn_history")
    run = partial(windows.keep_windows_current, account="nameOrig", job=job)
    table = run_with_restart(run, feed, history, "windows")
    assert_same_rows(
        table.read().drop("mean_amount"),
        run_duckdb_query(streams_sql.HOURLY_SENDER_COUNTS, awkward_data),
    )


def test_trailing_windows_recover_after_restart_and_evict_expired_state(
    awkward_data, job, feed
):
    history = sorted(
        read_table_rows(awkward_data, "txn_history"), key=lambda row: row["arrived_at"]
    )
    table = run_with_restart(
        partial(accounts.append_trailing_features, job=job),
        feed,
        history,
        "trailing_features",
    )
    assert_same_rows(
        table.read(), run_duckdb_query(streams_sql.TRAILING_HOUR_FEATURES, awkward_data)
    )

    retained_arrival_times = (
        job.table("recent_payments").read_batch(1).toArrow()["arrived_at"].to_pylist()
    )
    assert min(retained_arrival_times) >= history[-1]["arrived_at"] - timedelta(hours=1)
    with pytest.raises(StreamingQueryException, match="arrived before"):
        accounts.append_trailing_features(feed.deliver(history[:1]), job)


def test_closed_window_is_appended_once_and_never_updated(job, feed):
    def run_and_read_closed_windows(*minutes):
        rows = [
            make_history_row(
                minute, amount=float(minute), event_time=make_timestamp(minutes=minute)
            )
            for minute in minutes
        ]
        table = windows.append_closed_windows(feed.deliver(rows), "nameDest", job)
        return [row[-2:] for row in to_sorted_rows(table.read())]

    assert run_and_read_closed_windows(10, 179) == []
    assert run_and_read_closed_windows(30, 180) == [(2, 20.0)]
    assert run_and_read_closed_windows(59, 60, 240) == [(2, 20.0), (1, 60.0)]


@pytest.mark.parametrize("tables", ["data", "awkward_data", "empty_data"])
def test_closed_windows_include_all_on_time_payments(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    sql = f"""
        WITH placed AS (
            SELECT *, date_trunc('hour', {to_utc("event_time")}) AS hour,
                   max({to_utc("event_time")}) OVER (ORDER BY arrived_at) AS newest_then,
                   max({to_utc("event_time")}) OVER () AS newest
            FROM txn_history WHERE nameDest IS NOT NULL AND event_time IS NOT NULL
        )
        SELECT nameDest, hour, count(*) FILTER (newest_then < hour + INTERVAL 3 HOURS), count(*), {MEAN_FINITE_AMOUNT}
        FROM placed WHERE newest >= hour + INTERVAL 3 HOURS GROUP BY nameDest, hour"""
    expected = {
        row[:2]: row[2:] for row in to_sorted_rows(run_duckdb_query(sql, data_dir))
    }
    emitted_rows = to_sorted_rows(streams.late_data_watermark(spark, data_dir))
    actual = {row[:2]: row[2:] for row in emitted_rows}
    assert len(actual) == len(emitted_rows) and set(actual) <= set(expected)
    for window, (on_time_count, total_count, expected_mean) in expected.items():
        count, actual_mean = actual.get(window, (0, None))
        assert on_time_count <= count <= total_count
        assert count < total_count or actual_mean == pytest.approx(expected_mean)


def test_restart_during_later_deployment_resumes_with_active_model(
    spark, awkward_data, job
):
    def run():
        validity_intervals = get_validity_intervals(read_registry(spark, awkward_data))
        routes = scoring.build_table_routes(job, [scoring.PREDICTIONS])
        scoring.replay_with_deployed_models(
            read_records(spark, awkward_data), validity_intervals, job, routes
        )

    with stop_after_writing("inbox", batch_id=1), pytest.raises(
        Exception, match="stopped"
    ):
        run()
    run()
    expected = run_duckdb_query(streams_sql.PREDICTIONS_BY_ACTIVE_MODEL, awkward_data)
    assert set(expected["model_id"].to_pylist()) == {2, 5, 9}
    assert_same_rows(
        scoring.get_output_table(job, scoring.PREDICTIONS)
        .read()
        .select(expected.column_names),
        expected,
    )


def test_alert_pipeline_resumes_and_ingests_new_files(spark, tmp_path):
    first_export = export(
        1,
        CSV_HEADER,
        make_csv_line(amount=150.0, isFraud=1),
        make_csv_line(amount=150.0, isFraud=1),
        make_csv_line(),
    )
    second_export = export(
        2, CSV_HEADER, make_csv_line(step=2, isFraud=1), make_csv_line(amount="")
    )
    with stop_after_writing(scoring.PREDICTIONS), pytest.raises(
        StreamingQueryException
    ):
        run_alert_pipeline(
            make_df(spark, first_export, LINE_SCHEMA),
            AMOUNT_THRESHOLD_BUNDLE,
            str(tmp_path),
        )
    report_df = run_alert_pipeline(
        make_df(spark, first_export + second_export, LINE_SCHEMA),
        AMOUNT_THRESHOLD_BUNDLE,
        str(tmp_path),
    )
    assert to_sorted_rows(report_df) == [(1, 3, 2, 300.0, 2, 2), (2, 1, 0, 0.0, 1, 0)]


def test_old_files_and_messages_are_processed_and_redeliveries_are_dropped(job, topic):
    routes = scoring.build_table_routes(job, [scoring.PREDICTIONS, scoring.ALERTS])
    for offset, age_days in ((1, 0), (2, 30), (3, 800), (1, 0)):
        records_df = topic.deliver(
            [
                make_topic_record(
                    offset,
                    make_payment(amount=500.0),
                    msg_time=make_timestamp(days=-age_days),
                )
            ],
            days_old=age_days,
        )
        scoring.run_scorer(records_df, AMOUNT_THRESHOLD_BUNDLE, job, routes)
    for _, table in routes:
        assert sorted(row.msg_offset for row in table.read().collect()) == [1, 2, 3]


def test_seen_offsets_use_one_row_per_block_and_distinguish_adjacent_offsets(
    job, topic
):
    table = job.table("messages")
    boundary_offsets = [-(2**63), -1, 2**15 - 1, 2**15, 2**63 - 1]
    for offsets in (
        [*range(0, 2000, 2), *boundary_offsets],
        [*range(2000), *boundary_offsets],
    ):
        consume_deduplicated(
            job,
            topic.deliver([make_topic_record(offset) for offset in offsets]),
            ["msg_offset"],
            table.write,
        )
    assert sorted(row.msg_offset for row in table.read_batch(1).collect()) == list(
        range(1, 2000, 2)
    )
    assert job.keyed_table("seen_offsets", ["_source", "_block"]).read().count() == 5


def test_deduplication_uses_partial_aggregation_before_shuffle(job, topic):
    plans = []
    consume_deduplicated(
        job,
        topic.deliver([make_topic_record(1)] * 50),
        ["msg_value"],
        lambda batch_df, _: plans.append(get_executed_plan(batch_df)),
    )
    assert "partial_first" in plans[0].partition("Exchange hashpartitioning")[2]


def test_line_republished_at_new_offset_is_deduplicated(spark, job, topic):
    def with_headers(df):
        return df.selectExpr(
            "*",
            "if(msg_offset > 100, 77L, NULL) AS origin",
            "msg_offset % 100 AS line_no",
        )

    routes = scoring.build_table_routes(job, [scoring.PREDICTIONS, scoring.REJECTS])
    for offsets in ([2, 102], [3, 202, 203]):
        records_df = topic.deliver(
            [make_topic_record(offset, make_payment()) for offset in offsets]
        )
        scoring.run_scorer(
            with_headers(records_df), AMOUNT_THRESHOLD_BUNDLE, job, routes
        )
    assert sorted(row.msg_offset for row in routes[0].sink.read().collect()) == [
        2,
        3,
        102,
        203,
    ]
    report_df = monitoring.compute_scorer_latency(
        with_headers(spark.read.parquet(str(topic.folder))), job
    )
    assert to_sorted_rows(report_df.select("messages", "backlog")) == [(4, 0)]


def test_aggregate_updates_while_consumer_runs_and_its_failure_stops_both_queries(
    spark, tmp_path, topic
):
    job = StreamJob(spark, str(tmp_path / "job"), "100 milliseconds")
    counts = []

    def write_batch(updates_df, batch_id):
        counts.append(updates_df.first()["count"])
        if batch_id == 1:
            raise RuntimeError("enough")
        topic.deliver([make_topic_record(1), make_topic_record(2)])

    with pytest.raises(StreamingQueryException, match="enough"):
        consume_into_aggregate(
            job,
            topic.deliver([make_topic_record(1)]),
            ["topic"],
            lambda df: df.groupBy().count(),
            write_batch,
        )
    assert counts == [1, 2] and not spark.streams.active


def test_pre_epoch_windows_close_normally(spark, tmp_path):
    december_1969 = [make_timestamp(days=-19_740, hours=hour) for hour in range(15)]
    history = [
        make_history_row(n, event_time=time, arrived_at=time)
        for n, time in enumerate(december_1969)
    ]
    closed_windows = streams.late_data_watermark(
        spark, write_tables(tmp_path, txn_history=history)
    ).toArrow()
    assert sorted(closed_windows["window_start"].to_pylist()) == december_1969[:12]


@pytest.mark.parametrize(
    "query", [streams.late_data_watermark, streams.stream_trailing_features]
)
def test_ordered_queries_run_in_multiple_batches(spark, small_data, query):
    assert (
        len({path.split("/")[-2] for path in query(spark, small_data).inputFiles()})
        >= 3
    )


def test_batches_can_be_printed_to_console(spark, tmp_path, capsys):
    data_dir = write_tables(
        tmp_path,
        txn_messages=[make_topic_record(4711, make_payment())],
        scoring_models=[make_registered_model(1)],
    )
    assert streams.score_message_stream(spark, data_dir, console=True).count() == 1
    stdout = capsys.readouterr().out
    assert "Batch 0" in stdout and "4711" in stdout


def test_stream_with_trigger_interval_runs_until_stopped(spark, tmp_path, topic):
    batch_sizes = []

    def write_batch(batch_df, batch_id):
        batch_sizes.append(batch_df.count())
        if batch_id == 1:
            raise RuntimeError("enough")
        topic.deliver([make_topic_record(2), make_topic_record(3)])

    with pytest.raises(StreamingQueryException, match="enough"):
        StreamJob(spark, str(tmp_path / "job"), "100 milliseconds").run(
            topic.deliver([make_topic_record(1)]), write_batch
        )
    assert batch_sizes == [1, 2]
    assert not spark.streams.active
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_stateful_batch_is_computed_once_in_self_join(job, topic):
    plans = []

    def write_batch(batch_df, batch_id):
        plans.append(
            get_executed_plan(
                batch_df.join(batch_df.select("msg_time").distinct(), "msg_time")
            )
        )

    job.run(
        topic.deliver([make_topic_record(1)]).dropDuplicates(list(MESSAGE_KEY)),
        write_batch,
    )
    assert plans[0].count("InMemoryTableScan") == 2


def test_cache_eviction_between_writes_does_not_change_output(spark, job, topic):
    before_table = job.table("before")
    after_table = job.table("after")

    def write_batch(batch_df, batch_id):
        before_table.write(batch_df, batch_id)
        spark.catalog.clearCache()
        after_table.write(batch_df, batch_id)

    for offsets in ([1, 2, 2], [2, 3], [1, 3, 4]):
        consume_deduplicated(
            job,
            topic.deliver([make_topic_record(offset) for offset in offsets]),
            MESSAGE_KEY,
            write_batch,
        )
    assert_same_rows(after_table.read(), before_table.read())
    assert to_sorted_rows(after_table.read().select("msg_offset")) == [
        (1,),
        (2,),
        (3,),
        (4,),
    ]


def test_opening_existing_table_without_checkpoint_raises(spark, job):
    job.table("predictions").write(spark.range(1), 0)
    with pytest.raises(FileNotFoundError, match="checkpoint"):
        job.table("predictions")


def test_replay_emits_multiple_ordered_batches_and_resumes(spark, job):
    table = job.table("numbers")

    def run():
        numbers_df, replay_job = replay_in_order(
            spark.range(900).repartition(7), ["id"], job
        )
        replay_job.run(numbers_df, table.write)

    with stop_after_writing("numbers", batch_id=1), pytest.raises(
        StreamingQueryException
    ):
        run()
    run()
    assert len(table.batch_ids()) >= 3
    assert [
        row.id for row in table.read_with_origin().orderBy("batch_id", "id").collect()
    ] == list(range(900))


def test_history_sink_accepts_any_step_and_supports_date_partition_pruning(
    spark, tmp_path
):
    steps = [None, -(2**31), -17_800_000, 0, 1, 2**31 - 1]
    data_dir = write_tables(
        tmp_path,
        txn_messages=[
            make_topic_record(n, make_payment(step=step))
            for n, step in enumerate(steps)
        ],
    )
    history_df = streams.raw_history_sink(spark, data_dir)
    assert_same_rows(
        history_df, run_duckdb_query(streams_sql.MESSAGE_HISTORY, data_dir)
    )
    assert "PartitionFilters: [isnotnull(event_date" in get_executed_plan(
        history_df.filter("event_date = DATE '2023-12-31'")
    )


def test_latency_and_backlog_match_hand_computed_values(spark):
    arrivals = [
        (0, 1, make_timestamp()),
        (0, 2, make_timestamp(seconds=2)),
        (0, 3, make_timestamp(seconds=20)),
        (0, 4, make_timestamp(seconds=30)),
        (1, 1, make_timestamp()),
    ]
    processed = [
        (0, 1, make_timestamp(seconds=10), False),
        (0, 2, make_timestamp(seconds=10), True),
        (0, 3, make_timestamp(seconds=23), False),
    ]
    report_df = latency_by_partition(
        create_small_dataframe(
            spark, arrivals, "msg_partition long, msg_offset long, msg_time timestamp"
        ),
        create_small_dataframe(
            spark,
            processed,
            "msg_partition long, msg_offset long, stored_at timestamp, rejected boolean",
        ),
    )
    active_partition, stalled_partition = report_df.orderBy("msg_partition").collect()
    assert active_partition.asDict() == {
        "msg_partition": 0,
        "messages": 4,
        "scored": 2,
        "rejected": 1,
        "mean_wait_seconds": 7.0,
        "p50_wait_seconds": 8.0,
        "p95_wait_seconds": 10.0,
        "p99_wait_seconds": 10.0,
        "max_wait_seconds": 10.0,
        "backlog": 1,
        "peak_backlog": 2,
    }
    assert (
        stalled_partition.backlog,
        stalled_partition.scored,
        stalled_partition.p50_wait_seconds,
    ) == (1, 0, None)


def test_messages_published_after_scorer_stops_count_as_backlog(spark, job, topic):
    initial_records = [
        make_topic_record(1, make_payment()),
        make_topic_record(2),
        make_topic_record(1, make_payment(), msg_partition=1),
    ]
    scoring.run_scorer(
        topic.deliver(initial_records),
        AMOUNT_THRESHOLD_BUNDLE,
        job,
        scoring.build_table_routes(job, scoring.OUTPUTS[2:]),
    )
    topic.deliver(
        [
            *initial_records,
            make_topic_record(3),
            *(make_topic_record(n, msg_partition=1) for n in (2, 3, 3, 4)),
            make_topic_record(9, msg_partition=2),
        ]
    )
    report_df = monitoring.compute_scorer_latency(
        spark.read.parquet(str(topic.folder)), job
    )
    counts_df = report_df.select(
        "msg_partition", "messages", "scored", "rejected", "backlog"
    )
    assert to_sorted_rows(counts_df) == [
        (0, 3, 1, 1, 1),
        (1, 4, 1, 0, 3),
        (2, 1, 0, 0, 1),
    ]


def test_latency_is_measured_to_first_successful_attempt(spark, tmp_path):
    def make_attempt(offset, seconds, topic="transactions"):
        stored_at = None if seconds is None else make_timestamp(seconds=seconds)
        return {
            "topic": topic,
            "msg_partition": 0,
            "msg_offset": offset,
            "received_at": make_timestamp(),
            "stored_at": stored_at,
        }

    records = [
        make_topic_record(1, make_payment()),
        make_topic_record(1, make_payment()),
        make_topic_record(2),
        make_topic_record(3, make_payment()),
        make_topic_record(4),
    ]
    attempts = [
        make_attempt(1, None),
        make_attempt(1, 30),
        make_attempt(1, 90),
        make_attempt(2, 10),
        make_attempt(3, None),
        make_attempt(5, 1),
    ]
    data_dir = write_tables(
        tmp_path,
        txn_messages=records,
        consumer_log=[*attempts, make_attempt(4, 1, "other")],
    )
    report_df = streams.scoring_latency_report(spark, data_dir)
    assert to_sorted_rows(
        report_df.select("scored", "rejected", "backlog", "mean_wait_seconds")
    ) == [(1, 1, 2, 20.0)]


def test_latency_report_accounts_for_every_message(spark, small_data):
    sql = f"""
        SELECT msg_partition, count(*), count(*) - count(stored_at),
               greatest(max(epoch_us(stored_at) - epoch_us(msg_time)), 0) / 1e6
        FROM ({streams_sql.RAW_MESSAGES}) LEFT JOIN (
            SELECT msg_partition, msg_offset, min(stored_at) AS stored_at
            FROM consumer_log WHERE topic = 'transactions' GROUP BY ALL
        ) USING (msg_partition, msg_offset) GROUP BY ALL"""
    report_df = streams.scoring_latency_report(spark, small_data)
    assert_same_rows(
        report_df.select("msg_partition", "messages", "backlog", "max_wait_seconds"),
        run_duckdb_query(sql, small_data),
    )
