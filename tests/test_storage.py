"""Tests for tables, topics, connectors and scratch storage. Host names are placeholders and are never contacted."""

import os
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrameReader, DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from riskloom.jobs.history import PaymentHistory
from riskloom.operators.frames import create_small_dataframe
from riskloom.schema import (
    LINE_SCHEMA,
    ORIGIN_KEY,
    RECORD_SCHEMA,
    SOURCED_HISTORY_SCHEMA,
)
from riskloom.sources.sinks import CASSANDRA_FORMAT, CassandraTable
from riskloom.sources.tables import BatchAppendTable, BatchStateTable, UpsertTable
from riskloom.sources.topics import FileTopic, open_topic
from riskloom.workspace import materialize, get_shared_dir
from tests.support import CSV_HEADER, make_csv_line, export, make_df, to_sorted_rows


def make_key_value_df(spark, *rows):
    return create_small_dataframe(spark, rows, "key string, value int")


def test_batch_writes_are_idempotent_and_readable_as_plain_parquet(spark, tmp_path):
    table = BatchAppendTable(spark, str(tmp_path))
    for batch_id, value in ((0, 1), (0, 2), (1, 3)):
        table.write(make_key_value_df(spark, ("a", value)), batch_id)
    assert to_sorted_rows(table.read()) == [("a", 1), ("a", 3)]
    assert to_sorted_rows(spark.read.parquet(str(tmp_path))) == [
        ("a", 1, 0),
        ("a", 3, 1),
    ]


def test_failed_write_exposes_no_partial_data(spark, tmp_path):
    table = BatchAppendTable(spark, str(tmp_path))
    with pytest.raises(Exception, match="lost"):
        table.write(
            spark.range(100).filter(F.assert_true(F.col("id") < 99, "lost").isNull()), 0
        )
    with pytest.raises(FileNotFoundError):
        table.read()
    table.write(spark.range(100), 0)
    assert table.read().count() == 100


def test_upsert_table_returns_latest_rows_across_snapshots(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), ["key"], snapshot_after=3)
    expected = {}
    for updates in ({"a": 1, "b": 1}, {"a": None}, {}, {"c": 4}, {"b": 5}, {"c": 6}):
        table.upsert(make_key_value_df(spark, *updates.items()))
        expected |= updates
        assert to_sorted_rows(table.read()) == sorted(expected.items())
    assert {path.split("/")[-2] for path in table.read().inputFiles()} == {
        "batch_id=4",
        "batch_id=5",
    }


def test_small_upserts_do_not_rewrite_large_table(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), ["key"], snapshot_after=1)
    table.upsert(spark.range(50_000).selectExpr("string(id) AS key", "0 AS value"))
    for value in (1, 2, 3):
        table.upsert(make_key_value_df(spark, ("7", value)))
    assert table.read_with_origin().count() == 50_003
    assert to_sorted_rows(table.read().filter("value > 0")) == [("7", 3)]


def test_state_table_deletes_only_batches_written_by_same_instance(spark, tmp_path):
    BatchStateTable(spark, str(tmp_path)).write(spark.range(1), 0)
    table = BatchStateTable(spark, str(tmp_path))
    for batch_id in range(5):
        table.write(spark.range(1), batch_id)
    assert table.batch_ids() == [0, 3, 4]


def test_materialize_writes_to_shared_dir(spark):
    (path,) = {
        os.path.dirname(path)
        for path in materialize(spark.range(5), "numbers").inputFiles()
    }
    assert path.startswith(f"file://{spark.conf.get('spark.checkpoint.dir')}/")


def test_shared_dir_must_be_configured_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))


@pytest.fixture
def connector(spark, monkeypatch):
    """Mock a connector that is not installed, capturing the format, options and written columns."""
    captured = {}
    kafka_df = spark.range(1).selectExpr(
        "binary(NULL) AS key",
        "binary('{}') AS value",
        "'payments' AS topic",
        "3 AS partition",
        "id AS offset",
        "current_timestamp() AS timestamp",
        "0 AS timestampType",
        "array(('origin' AS key, binary('-5') AS value), ('line_no' AS key, binary('2') AS value)) AS headers",
    )

    def capture_call(self, source=None, **options):
        captured.update(options or {"format": source})
        return self

    for builder in (DataFrameReader, DataStreamReader, DataFrameWriter):
        monkeypatch.setattr(builder, "format", capture_call)
        monkeypatch.setattr(builder, "options", capture_call)
    for reader in (DataFrameReader, DataStreamReader):
        monkeypatch.setattr(reader, "load", lambda self: kafka_df)
    monkeypatch.setattr(
        DataFrameWriter, "save", lambda self: captured.update(columns=self._df.dtypes)
    )
    return captured


def test_kafka_source_has_same_record_schema_as_file_source(spark, connector):
    topic = open_topic(
        spark,
        "kafka://one.invalid:9092,two.invalid:9092/payments?maxOffsetsPerTrigger=500",
    )
    assert (
        topic.stream().drop(*ORIGIN_KEY).schema.simpleString()
        == RECORD_SCHEMA.simpleString()
    )
    assert topic.read().select(*ORIGIN_KEY).collect() == [(-5, 2)]
    assert connector == {
        "format": "kafka",
        "kafka.bootstrap.servers": "one.invalid:9092,two.invalid:9092",
        "subscribe": "payments",
        "startingOffsets": "earliest",
        "includeHeaders": "true",
        "maxOffsetsPerTrigger": "500",
    }


def test_kafka_publish_writes_unkeyed_bytes_with_source_line_headers(spark, connector):
    messages_df = spark.sql(
        "SELECT 1L AS file_id, 2L AS line_no, binary('{}') AS msg_value"
    )
    open_topic(spark, "kafka://one.invalid:9092").publish(messages_df, "first")
    expected_columns = [
        ("value", "binary"),
        ("headers", "array<struct<key:string,value:binary>>"),
    ]
    assert (connector["topic"], connector["columns"]) == (
        "transactions",
        expected_columns,
    )
    assert open_topic(spark, "hdfs://storage.invalid/topic") == FileTopic(
        spark, "hdfs://storage.invalid/topic"
    )


def test_cassandra_is_addressed_by_keyspace_and_table(spark, connector):
    table = CassandraTable(spark, "risk", "predictions")
    df = make_key_value_df(spark, ("a", 1))
    table.write(df, 0)
    assert connector == {
        "format": CASSANDRA_FORMAT,
        "keyspace": "risk",
        "table": "predictions",
        "columns": df.dtypes,
    }
    assert table.create_statement(df.schema, ["key"]) == (
        'CREATE TABLE IF NOT EXISTS risk.predictions ("key" text, "value" int, PRIMARY KEY (("key")));'
    )


def test_history_can_be_mirrored_to_cassandra(spark, connector, tmp_path):
    history = PaymentHistory(
        spark, str(tmp_path), CassandraTable(spark, "risk", "history")
    )
    history.load_exports(
        make_df(spark, export(1, CSV_HEADER, make_csv_line()), LINE_SCHEMA)
    )
    assert (connector["table"], connector["columns"]) == (
        "history",
        make_df(spark, [], SOURCED_HISTORY_SCHEMA).dtypes,
    )
