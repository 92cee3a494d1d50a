"""Tests for parsing and loading CSV exports. All malformed lines are synthetic."""

import contextlib
import csv
import gzip
import io
import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskloom.functions.cells import split_csv_line
from riskloom.jobs.ingest import load_history, load_valid_files, publish_exports
from riskloom.jobs.loads import BAD_LINES, ChangedFileError, load_new_files
from riskloom.jobs.profiles import upsert_profiles_from_exports, store_profiles
from riskloom.operators.accounts import totals_to_means
from riskloom.operators.csv_lines import (
    select_rejected_lines,
    select_valid_lines,
    parse_lines,
)
from riskloom.plans import ingest
from riskloom.plans.common_sql import VALID_LINES, STEP_START
from riskloom.schema import (
    HISTORY_SCHEMA,
    LINE_SCHEMA,
    MONEY_FIELDS,
    PAYMENT_FIELDS,
    TEXT_FIELDS,
)
from riskloom.sources.csv_files import list_csv_files, read_csv_files
from riskloom.sources.tables import BatchAppendTable
from riskloom.sources.topics import FileTopic
from tests.support import (
    CSV_HEADER,
    Stop,
    assert_same_rows,
    make_csv_line,
    generate_corrupted_copies,
    run_duckdb_query,
    export,
    get_executed_plan,
    make_df,
    make_payment,
    to_sorted_rows,
    stop_after_writing,
    make_history_row,
)

CSV_FIELDS_STRATEGY = st.lists(st.text('a,"é \\', max_size=6), min_size=1, max_size=6)
FIRST_EXPORT = export(
    1,
    CSV_HEADER,
    make_csv_line(),
    make_csv_line(),
    "broken",
    make_csv_line(step=25, amount=40.0),
)
SECOND_EXPORT = export(2, CSV_HEADER, make_csv_line(nameOrig="C2", amount=20.0))


def lines(spark, *exports):
    return make_df(
        spark, [line for export_lines in exports for line in export_lines], LINE_SCHEMA
    )


@settings(max_examples=10, deadline=None, derandomize=True)
@given(st.lists(CSV_FIELDS_STRATEGY, min_size=20, max_size=60), st.booleans())
def test_fields_round_trip_through_stdlib_csv_writer(spark, rows, quote_all):
    buffer = io.StringIO()
    csv.writer(
        buffer, quoting=csv.QUOTE_ALL if quote_all else csv.QUOTE_MINIMAL
    ).writerows(rows)
    lines_df = lines(spark, export(1, *buffer.getvalue().splitlines()))
    assert [
        fields
        for _, fields in sorted(
            lines_df.select("line_no", split_csv_line("line_text")).collect()
        )
    ] == rows


def test_fields_are_mapped_by_header_name_using_last_duplicate(spark):
    payment = make_payment(amount=7.5)
    columns = ["amount", *reversed(PAYMENT_FIELDS)]
    csv_line = ",".join(["999", *(str(payment[name]) for name in columns[1:])])
    (row,) = select_valid_lines(
        parse_lines(lines(spark, export(1, ",".join(columns), csv_line)))
    ).collect()
    assert row.asDict() == {"file_id": 1, "line_no": 2, **payment}


def test_rejected_lines_report_first_invalid_field(spark):
    expected_errors = {
        make_csv_line(step="1.0", amount=""): ("bad_number", "step"),
        make_csv_line(amount=""): ("empty", "amount"),
        make_csv_line(amount=" "): ("bad_number", "amount"),
        make_csv_line(oldbalanceDest="NaN"): ("bad_number", "oldbalanceDest"),
        make_csv_line(newbalanceDest="1e999"): ("bad_number", "newbalanceDest"),
        make_csv_line(isFraud=2**31): ("bad_number", "isFraud"),
        "1,DEBIT,5": ("empty", "oldbalanceOrg"),
    }
    rejected_df = select_rejected_lines(
        parse_lines(
            lines(
                spark,
                export(1, CSV_HEADER, *expected_errors),
                export(2, "step,type", "1,DEBIT"),
            )
        )
    )
    actual = {
        row.line_text: (row.reason, row.bad_field) for row in rejected_df.collect()
    }
    assert actual == {**expected_errors, "1,DEBIT": ("bad_header", None)}


def test_fuzzed_lines_match_python_type_conversion(spark):
    def parse_number(name, raw_value):
        value = float(raw_value) if name in MONEY_FIELDS else int(raw_value)
        in_range = (
            math.isfinite(value) if name in MONEY_FIELDS else -(2**31) <= value < 2**31
        )
        if not in_range or set(raw_value) - set("0123456789+-.eE "):
            raise ValueError(raw_value)
        return value

    fuzzed_lines = generate_corrupted_copies(
        make_csv_line(),
        [*",.-+eEdfx_019 \t٧", "NaN", "inf", "9" * 10, "e400", ""],
        20_000,
    )
    expected = {}
    for line_no, fields in enumerate(
        csv.DictReader(fuzzed_lines, PAYMENT_FIELDS, restval=""), start=2
    ):
        with contextlib.suppress(ValueError):
            expected[line_no] = tuple(
                fields[n] if n in TEXT_FIELDS else parse_number(n, fields[n])
                for n in PAYMENT_FIELDS
            )
    actual = select_valid_lines(
        parse_lines(lines(spark, export(1, CSV_HEADER, *fuzzed_lines)))
    ).collect()
    assert {row.line_no: row[2:] for row in actual} == expected


def test_parsing_splits_each_line_once_without_shuffle(spark, small_data):
    plan = get_executed_plan(ingest.csv_scan_typed(spark, small_data))
    assert "Exchange hashpartitioning" not in plan
    data_side, _, header_side = plan.partition("BroadcastExchange")
    assert (
        data_side.count("split(line_text") == header_side.count("split(line_text") == 1
    )


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    csv_lines = [
        CSV_HEADER,
        *(make_csv_line(step=step) if step % 50 else "" for step in range(2000)),
    ]
    (tmp_path / "large.csv").write_text("\r\n".join(csv_lines), encoding="utf-8-sig")
    (tmp_path / "small.csv.gz").write_bytes(
        gzip.compress("\n".join(csv_lines[:4]).encode())
    )
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    try:
        rows = (
            read_csv_files(spark, str(tmp_path))
            .join(list_csv_files(spark, str(tmp_path)), "file_id")
            .collect()
        )
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    for name, expected in (("large.csv", csv_lines), ("small.csv.gz", csv_lines[:4])):
        numbered_lines = sorted(
            (row.line_no, row.line_text) for row in rows if row.file_path.endswith(name)
        )
        assert numbered_lines == list(enumerate(expected, start=1))


@pytest.mark.parametrize("tables", ["data", "awkward_data", "empty_data"])
def test_history_load_assigns_unique_id_to_every_valid_line(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    loaded = ingest.csv_load_history(spark, data_dir).toArrow()
    fields = ", ".join(
        f"nullif({name}, '')" if name in TEXT_FIELDS else name
        for name in PAYMENT_FIELDS
    )
    expected = run_duckdb_query(
        f"SELECT file_id, line_no, {STEP_START}::DATE, {fields} FROM {VALID_LINES}",
        data_dir,
    )
    assert_same_rows(loaded.drop_columns("txn_id"), expected)
    assert len(set(loaded["txn_id"].to_pylist()) - {None}) == loaded.num_rows


def test_reloading_file_is_idempotent(spark, tmp_path):
    initial_rows = to_sorted_rows(
        load_history(lines(spark, FIRST_EXPORT), str(tmp_path)).read()
    )
    load_history(lines(spark, SECOND_EXPORT, FIRST_EXPORT), str(tmp_path))
    history_df = load_history(
        lines(spark, FIRST_EXPORT, SECOND_EXPORT), str(tmp_path)
    ).read()
    assert to_sorted_rows(history_df.filter("file_id = 1")) == initial_rows
    assert history_df.count() == history_df.select("txn_id").distinct().count() == 4
    assert BatchAppendTable(spark, f"{tmp_path}/{BAD_LINES}").read().count() == 1

    single_date_df = history_df.filter("event_date = DATE '2024-01-02'")
    assert "PartitionFilters: [isnotnull(event_date" in get_executed_plan(
        single_date_df
    )
    assert single_date_df.count() == 1


def test_interrupted_load_requires_original_files_to_resume(spark, tmp_path):
    topic = FileTopic(spark, str(tmp_path / "topic"))
    with stop_after_writing("topic"), pytest.raises(Stop):
        publish_exports(lines(spark, FIRST_EXPORT), topic, str(tmp_path))
    with pytest.raises(ValueError, match="cut short"):
        publish_exports(lines(spark, SECOND_EXPORT), topic, str(tmp_path))
    publish_exports(lines(spark, FIRST_EXPORT, SECOND_EXPORT), topic, str(tmp_path))
    assert (
        topic.read().count()
        == topic.read().select("msg_partition", "msg_offset").distinct().count()
        == 4
    )


def test_sequential_publishers_write_unique_offsets_to_shared_topic(spark, tmp_path):
    topic = FileTopic(spark, str(tmp_path / "topic"))
    publish_exports(lines(spark, FIRST_EXPORT), topic, str(tmp_path / "one"))
    publish_exports(lines(spark, SECOND_EXPORT), topic, str(tmp_path / "other"))
    assert topic.read().select("msg_partition", "msg_offset").distinct().count() == 4


def test_strict_load_report_includes_files_from_previous_runs(spark, tmp_path):
    load_valid_files(lines(spark, FIRST_EXPORT), str(tmp_path))
    assert to_sorted_rows(
        load_valid_files(lines(spark, SECOND_EXPORT), str(tmp_path))
    ) == [
        (1, "failed", 4, 1, 4, 0, 0.0),
        (2, "loaded", 1, 0, None, 1, 20.0),
    ]


def test_profile_upsert_is_idempotent_after_crash_or_rerun(spark, tmp_path):
    store_profiles(
        make_df(
            spark,
            [make_history_row(1, amount=20.0), make_history_row(2, nameOrig="C9")],
            HISTORY_SCHEMA,
        ),
        str(tmp_path),
    )
    with stop_after_writing("profiles"), pytest.raises(Stop):
        upsert_profiles_from_exports(lines(spark, FIRST_EXPORT), str(tmp_path))
    for _ in range(2):
        table = upsert_profiles_from_exports(
            lines(spark, FIRST_EXPORT, SECOND_EXPORT), str(tmp_path)
        )
    assert to_sorted_rows(totals_to_means(table.read()).filter("role = 'sender'")) == [
        ("sender", "C1", 4, 20.0),
        ("sender", "C2", 1, 20.0),
        ("sender", "C9", 1, 10.0),
    ]


def test_load_fails_if_loaded_file_was_modified(spark, tmp_path):
    def write_and_load(*csv_lines):
        (tmp_path / "export.csv").write_text("\n".join([CSV_HEADER, *csv_lines]))
        return load_history(
            read_csv_files(spark, str(tmp_path / "export.csv")),
            str(tmp_path / "loaded"),
        )

    history = write_and_load(make_csv_line())
    with pytest.raises(ChangedFileError, match="has changed"):
        write_and_load(make_csv_line(), make_csv_line(), make_csv_line(step=2))
    assert history.read().count() == 1


def test_large_load_commits_in_batches_and_retries_only_failed_batch(spark, tmp_path):
    lines_df = lines(
        spark, *(export(file_id, CSV_HEADER, make_csv_line()) for file_id in range(5))
    )
    load_calls = []

    def load_batch(parsed_df, load_id):
        load_calls.append((load_id, sorted(row.file_id for row in parsed_df.collect())))
        if len(load_calls) == 2:
            raise Stop

    two_files_bytes = 2 * (len(CSV_HEADER + make_csv_line()) + 2)
    with pytest.raises(Stop):
        load_new_files(lines_df, str(tmp_path), load_batch, two_files_bytes)
    load_new_files(lines_df, str(tmp_path), load_batch, two_files_bytes)
    assert load_calls == [(0, [0, 1]), (1, [2, 3]), (1, [2, 3]), (2, [4])]
