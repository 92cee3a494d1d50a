"""Test data builders and result comparison helpers."""

import json
import math
import os
import random
import time
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from riskloom.schema import (
    CONSUMER_LOG_SCHEMA,
    HISTORY_SCHEMA,
    LABEL_EVENT_SCHEMA,
    LINE_SCHEMA,
    PAYMENT_FIELDS,
    RECORD_SCHEMA,
    REGISTRY_SCHEMA,
)
from riskloom.sources.datasets import stream_parquet
from riskloom.sources.files import StoragePath

START_TIME = datetime(2024, 1, 1, tzinfo=UTC)
CSV_HEADER = ",".join(PAYMENT_FIELDS)
TABLE_SCHEMAS = {
    "txn_history": HISTORY_SCHEMA,
    "txn_csv_lines": LINE_SCHEMA,
    "txn_messages": RECORD_SCHEMA,
    "scoring_models": REGISTRY_SCHEMA,
    "label_events": LABEL_EVENT_SCHEMA,
    "consumer_log": CONSUMER_LOG_SCHEMA,
}


def make_timestamp(**since_start) -> datetime:
    return START_TIME + timedelta(**since_start)


def make_payment(**overrides) -> dict:
    """Build a valid payment between two dummy accounts, with optional field overrides."""
    return {
        "step": 1,
        "type": "PAYMENT",
        "amount": 10.0,
        "nameOrig": "C1",
        "oldbalanceOrg": 100.0,
        "newbalanceOrig": 90.0,
        "nameDest": "M1",
        "oldbalanceDest": 0.0,
        "newbalanceDest": 0.0,
        "isFraud": 0,
        "isFlaggedFraud": 0,
        **overrides,
    }


def make_history_row(txn_id: int, **overrides) -> dict:
    return make_payment(
        **{
            "txn_id": txn_id,
            "event_time": START_TIME,
            "arrived_at": START_TIME,
            **overrides,
        }
    )


def make_topic_record(
    offset: int, value: dict | bytes | None = None, **overrides
) -> dict:
    payload = json.dumps(value).encode() if isinstance(value, dict) else value
    position = {"topic": "transactions", "msg_partition": 0, "msg_offset": offset}
    return {**position, "msg_time": START_TIME, "msg_value": payload, **overrides}


def make_label_event(
    label_id: int, offset: int, label: int | None, **overrides
) -> dict:
    key_fields = {"label_id": label_id, "msg_partition": 0, "msg_offset": offset}
    return {**key_fields, "labelled_at": START_TIME, "isFraud": label, **overrides}


def make_registered_model(
    model_id: int, deployed_at: datetime = START_TIME, **overrides
) -> dict:
    """Build a registry row for a model that alerts on amounts above 100."""
    weights = {"intercept": -12.5, "w_amount": 0.125, "w_orig": 0.0, "w_dest": 0.0}
    return {"model_id": model_id, "deployed_at": deployed_at, **weights, **overrides}


def make_csv_line(**overrides) -> str:
    return ",".join(str(value) for value in make_payment(**overrides).values())


def export(file_id: int, *lines: str) -> list[dict]:
    return [
        {"file_id": file_id, "line_no": line_no, "line_text": text}
        for line_no, text in enumerate(lines, start=1)
    ]


def generate_corrupted_copies[Text: (str, bytes)](
    original: Text, fragments: list[Text], count: int
) -> list[Text]:
    """Return copies of the text, each with a fragment inserted or substituted at one or two random positions."""
    rng = random.Random(11)

    def corrupt(text: Text) -> Text:
        position = rng.randrange(len(text) + 1)
        return (
            text[:position]
            + rng.choice(fragments)
            + text[position + rng.choice([0, 0, 1, 3]) :]
        )

    return [
        corrupt(corrupt(original) if rng.random() < 0.5 else original)
        for _ in range(count)
    ]


def make_df(spark, rows: list[dict], schema) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )


def write_parquet(path: Path, rows: list[dict], schema) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(schema)), path)


class Inbox:
    """A streaming source directory that receives one Parquet file per delivery."""

    def __init__(self, spark, folder: Path, schema):
        self.spark = spark
        self.folder = folder
        self.schema = schema
        self.deliveries = 0

    def deliver(self, rows: list[dict], days_old: int = 0) -> DataFrame:
        self.deliveries += 1
        staging_path = self.folder / "_draft"
        mtime = time.time() - 86400 * days_old
        write_parquet(staging_path, rows, self.schema)
        os.utime(staging_path, (mtime, mtime))
        staging_path.rename(self.folder / f"{self.deliveries}.parquet")
        return stream_parquet(self.spark, str(self.folder), self.schema)


def write_tables(folder: Path, **tables: list[dict]) -> str:
    for name, schema in TABLE_SCHEMAS.items():
        write_parquet(folder / f"{name}.parquet", tables.get(name, []), schema)
    return str(folder)


def run_duckdb_query(sql: str, data_dir: str, **extra_tables: pa.Table) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in `data_dir` and any extra Arrow tables."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        for name, table in extra_tables.items():
            connection.register(name, table)
        return pa.table(connection.sql(sql))


def to_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Return sorted rows, casting timestamps and dates to integers so years beyond Python's range can be compared."""
    table = result.toArrow() if isinstance(result, DataFrame) else result

    def to_python_values(column: pa.ChunkedArray) -> list:
        if pa.types.is_timestamp(column.type):
            return column.cast(pa.int64()).to_pylist()
        return (
            column.cast(pa.int32()) if pa.types.is_date(column.type) else column
        ).to_pylist()

    float_mask = [pa.types.is_floating(field.type) for field in table.schema]

    def sort_key(row: tuple) -> list[str]:
        exact_keys = [
            repr(value) for value, is_float in zip(row, float_mask) if not is_float
        ]
        return exact_keys + [
            repr(value and f"{value:.9g}")
            for value, is_float in zip(row, float_mask)
            if is_float
        ]

    return sorted(zip(*map(to_python_values, table.columns)), key=sort_key)


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    actual_rows = to_sorted_rows(actual)
    expected_rows = to_sorted_rows(expected)
    assert len(actual_rows) == len(expected_rows)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        if actual_row != expected_row:
            assert actual_row == tuple(
                _approx(value, tolerance) for value in expected_row
            )


def _approx(value, tolerance: float):
    if isinstance(value, float):
        return pytest.approx(
            value, rel=tolerance, abs=tolerance, nan_ok=math.isnan(value)
        )
    return value


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


class Stop(Exception):
    """Raised to simulate a crash."""


@contextmanager
def stop_after_writing(table: str, batch_id: int | None = None) -> Iterator[None]:
    """Simulate a crash right after a batch becomes visible in `table`, before progress is recorded."""
    original_move_to = StoragePath.move_to

    def move_then_crash(self: StoragePath, target: StoragePath) -> None:
        original_move_to(self, target)
        if f"/{table}/batch_id={'' if batch_id is None else batch_id}" in str(target):
            raise Stop(f"stopped after writing {target}")

    with mock.patch.object(StoragePath, "move_to", move_then_crash):
        yield
