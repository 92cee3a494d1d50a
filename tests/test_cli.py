"""End-to-end CLI tests, from CSV files on disk to stored predictions."""

import json

import pytest

from riskloom.cli import build_parser
from riskloom.plans.common_sql import VALID_LINES, SCORED_HISTORY, SCORED_MESSAGES
from riskloom.schema import PREDICTION_SCHEMA
from riskloom.sources.tables import UpsertTable
from tests.support import run_duckdb_query, to_sorted_rows


@pytest.fixture
def riskloom(spark, capsys):
    def run_command(command: str) -> str:
        args = build_parser().parse_args(command.split())
        args.run(spark, args)
        return capsys.readouterr().out

    return run_command


@pytest.fixture(scope="module")
def csv_folder(small_data, tmp_path_factory):
    folder = tmp_path_factory.mktemp("exports")
    sql = "SELECT file_id, string_agg(line_text || chr(10), '' ORDER BY line_no) FROM txn_csv_lines GROUP BY file_id"
    for file_id, text in to_sorted_rows(run_duckdb_query(sql, small_data)):
        (folder / f"{file_id}.csv").write_text(text, encoding="utf-8")
    return folder


def count(relation: str, data_dir: str) -> int:
    return run_duckdb_query(f"SELECT 1 FROM {relation}", data_dir).num_rows


def test_train_publish_score_and_monitor(
    spark, riskloom, csv_folder, small_data, tmp_path
):
    valid_count = count(VALID_LINES, small_data)
    summary = json.loads(
        riskloom(f"train --csv {csv_folder} --output {tmp_path}/model")
    )
    assert summary["input"]["rows"] == valid_count

    riskloom(
        f"publish --csv {csv_folder} --topic {tmp_path}/topic --output {tmp_path}/publisher"
    )
    stdout = riskloom(
        f"score --topic {tmp_path}/topic --model {tmp_path}/model --output {tmp_path}/scorer --console"
    )
    assert "Batch 0" in stdout and "prediction" in stdout
    predictions_df = spark.read.parquet(f"{tmp_path}/scorer/predictions").drop(
        "batch_id"
    )
    assert (predictions_df.count(), predictions_df.schema) == (
        valid_count,
        PREDICTION_SCHEMA,
    )
    assert '"is_fraud" int' in riskloom("cassandra-table --cassandra risk predictions")
    assert "is_fraud" in riskloom(f"predictions --scorer {tmp_path}/scorer")
    assert "peak_backlog" in riskloom(
        f"latency --topic {tmp_path}/topic --scorer {tmp_path}/scorer"
    )


def test_alerts_respect_threshold(spark, riskloom, small_data, tmp_path):
    source_args = f"--topic {small_data}/txn_messages.parquet --registry {small_data}/scoring_models.parquet"
    riskloom(f"score {source_args} --output {tmp_path} --tables alerts --threshold 0.1")
    expected = count(f"{SCORED_MESSAGES} WHERE probability > 0.1", small_data)
    assert spark.read.parquet(f"{tmp_path}/alerts").count() == expected


def test_trains_and_rescores_from_loaded_history(
    spark, riskloom, csv_folder, small_data, tmp_path
):
    riskloom(f"load --csv {csv_folder} --output {tmp_path}")
    stdout = riskloom(
        f"train-from-history --history {tmp_path}/history --kind full --output {tmp_path}/model"
    )
    assert "type_TRANSFER" in stdout
    riskloom(
        f"rescore --history {tmp_path}/history --model {tmp_path}/model --output {tmp_path}"
    )
    assert UpsertTable(
        spark, f"{tmp_path}/predictions", ["txn_id"]
    ).read().count() == count(VALID_LINES, small_data)


def test_trains_behaviour_model_on_scorer_history(
    spark, riskloom, small_data, tmp_path
):
    topic_arg = f"--topic {small_data}/txn_messages.parquet"
    registry_arg = f"--registry {small_data}/scoring_models.parquet"
    riskloom(
        f"score {topic_arg} {registry_arg} --output {tmp_path}/first --tables history"
    )
    history_arg = f"--history {tmp_path}/first/history"
    stdout = riskloom(
        f"train-from-history {history_arg} --kind behaviour --output {tmp_path}/model"
    )
    assert "orig_freq_24h" in stdout and "has converged" in stdout
    riskloom(f"score {topic_arg} --model {tmp_path}/model --output {tmp_path}/second")
    riskloom(f"rescore {history_arg} --model {tmp_path}/model --output {tmp_path}")
    for predictions_path in (
        f"{tmp_path}/second/predictions",
        f"{tmp_path}/predictions",
    ):
        assert spark.read.parquet(predictions_path).count() == count(
            SCORED_MESSAGES, small_data
        )


def test_accuracy_promote_export_and_latency_commands(
    spark, riskloom, small_data, tmp_path
):
    topic_arg = f"--topic {small_data}/txn_messages.parquet"
    registry_arg = f"--registry {small_data}/scoring_models.parquet"
    eval_args = (
        f"{topic_arg} {registry_arg} --verdicts {small_data}/label_events.parquet"
    )
    assert "fraud_recall" in riskloom(
        f"accuracy {eval_args} --output {tmp_path}/accuracy"
    )
    riskloom(
        f"promote {eval_args} --history {small_data}/txn_history.parquet --holdout 2024-02-05 --output {tmp_path}"
    )
    riskloom(f"export --registry {tmp_path}/registry --output {tmp_path}/deployed")
    riskloom(
        f"latency {topic_arg} --log {small_data}/consumer_log.parquet --report {tmp_path}/latency --rows 1"
    )
    assert (tmp_path / "deployed/spark_ml").is_dir() and spark.read.parquet(
        f"{tmp_path}/latency"
    ).count() >= 6


def test_rescoring_twice_leaves_one_row_per_payment(
    spark, riskloom, small_data, tmp_path
):
    source_args = f"--history {small_data}/txn_history.parquet --registry {small_data}/scoring_models.parquet"
    for _ in range(2):
        riskloom(f"rescore {source_args} --output {tmp_path}")
    scored_df = UpsertTable(spark, f"{tmp_path}/predictions", ["txn_id"]).read()
    rejected_df = UpsertTable(spark, f"{tmp_path}/rejects", ["txn_id"]).read()
    assert scored_df.count() == count(SCORED_HISTORY, small_data)
    assert scored_df.count() + rejected_df.count() == count("txn_history", small_data)


def test_strict_load_reports_failed_files(riskloom, csv_folder, tmp_path):
    stdout = riskloom(f"load-strictly --csv {csv_folder} --output {tmp_path}")
    assert any("failed" in line and ".csv" in line for line in stdout.splitlines())


def test_inspects_exports_and_runs_named_queries(
    spark, riskloom, csv_folder, small_data, tmp_path
):
    assert "oldbalanceOrg" in riskloom(f"inspect --csv {csv_folder}")
    assert "share_pct" in riskloom(f"query --name class_share --data {small_data}")
    riskloom(f"query --name preview --data {small_data} --output {tmp_path}/preview")
    assert spark.read.parquet(f"{tmp_path}/preview").count() == 2


def test_model_and_registry_options_are_mutually_exclusive():
    with pytest.raises(SystemExit):
        build_parser().parse_args(
            "score --topic t --output o --model m --registry r".split()
        )
