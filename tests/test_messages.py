"""Tests for message encoding and decoding. The corrupted payloads in this module are synthetic."""

import json
import math

import pytest

from riskloom.operators.messages import decode_messages, validate_messages
from riskloom.plans import ingest
from riskloom.schema import MONEY_FIELDS, NUMBER_FIELDS, PAYMENT_FIELDS, RECORD_SCHEMA
from riskloom.sources.datasets import read_history, read_records
from tests.support import (
    assert_same_rows,
    generate_corrupted_copies,
    get_executed_plan,
    make_df,
    make_payment,
    make_topic_record,
)

MALFORMED_MESSAGES = [
    b"{'step': 1}",
    b"{step: 1}",
    b'{"step": 1,}',
    b'{"step": 01}',
    b'{"step": +1}',
    b'{"step": 1e2}',
    b'{"step": NaN}',
    b'{"step": -2147483649}',
    b'{"amount": "Infinity"}',
    b'{"amount": "\\u004eaN"}',
    b'{"amount": +INF}',
    b'{"amount": NaN, "oldbalanceOrg": "NaN"}',
    b'{"type": "line\nbreak"}',
    b'{"step": 1} // note',
    b'{"step": 1},{"step": 2}',
    b'{"step": 1}]}',
    b'{"step": 1},{"step": 2}]}',
    b'{"step": 1}],"items":[{"step": 2}',
    b'\xef\xbb\xbf{"step": 1}',
    '{"step": 1}'.encode("utf-16"),
    b'"text"',
]


def decode_and_collect(spark, payloads):
    records_df = make_df(
        spark,
        [make_topic_record(offset, payload) for offset, payload in enumerate(payloads)],
        RECORD_SCHEMA,
    )
    return decode_messages(records_df).orderBy("msg_offset").collect()


def test_payload_is_malformed_unless_single_strict_json_object(spark):
    rows = decode_and_collect(spark, MALFORMED_MESSAGES)
    assert [bytes(row.msg_value) for row in rows if not row.malformed] == []
    assert {row[name] for row in rows for name in PAYMENT_FIELDS} == {None}


def parse_with_stdlib(payload: bytes) -> dict | None:
    """Return the message's numeric fields, or None if the message is malformed."""
    try:
        message = json.loads(payload.decode())
    except ValueError:
        return None
    if not isinstance(message, dict):
        return None
    numeric_fields = {name: message.get(name) for name in NUMBER_FIELDS}
    for name, value in numeric_fields.items():
        is_int32 = type(value) is int and -(2**31) <= value < 2**31
        if not (
            value is None
            or is_int32
            or (name in MONEY_FIELDS and type(value) in (int, float))
        ):
            return None
    return numeric_fields | {
        name: float(numeric_fields[name])
        for name in MONEY_FIELDS
        if numeric_fields[name] is not None
    }


def test_decoding_fuzzed_messages_matches_stdlib_parser(spark):
    valid_payload = json.dumps(
        make_payment(nameOrig="é", oldbalanceDest=math.inf, fee={"amount": [1, None]})
    ).encode()
    fuzz_tokens = [bytes([byte]) for byte in b"{}[]\",:.-+eE019 \t\n\\\x00\xc3/'"]
    fuzz_tokens += [b"NaN", b"null", b"true", b"9" * 11, b""]
    for row in decode_and_collect(
        spark, generate_corrupted_copies(valid_payload, fuzz_tokens, 20_000)
    ):
        expected = parse_with_stdlib(bytes(row.msg_value))
        assert row.malformed == (expected is None), row.msg_value
        if expected is not None:
            assert repr({name: row[name] for name in NUMBER_FIELDS}) == repr(expected)


def test_accepts_unquoted_non_finite_numbers_and_unknown_fields(spark):
    first, second = decode_and_collect(
        spark,
        [
            make_payment(
                amount=math.nan, oldbalanceOrg=-math.inf, nameOrig='"NaN" Infinity'
            ),
            {
                "unparsed": "x",
                "items": [1],
                "Step": "x",
                "fee": {"step": "x"},
                "step": -(2**31),
                "amount": 3,
            },
        ],
    )
    assert math.isnan(first.amount)
    assert (first.malformed, first.oldbalanceOrg, first.nameOrig) == (
        False,
        -math.inf,
        '"NaN" Infinity',
    )
    assert (second.malformed, second.step, second.amount, second.type) == (
        False,
        -(2**31),
        3.0,
        None,
    )


@pytest.mark.parametrize("tables", ["small_data", "awkward_data"])
def test_encoding_round_trips_through_both_spark_and_python(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    history_df = read_history(spark, data_dir).select("txn_id", *PAYMENT_FIELDS)
    messages_df = ingest.json_encode(spark, data_dir)
    assert_same_rows(
        decode_messages(messages_df).select(history_df.columns), history_df, tolerance=0
    )

    parsed_messages = [
        {"txn_id": txn_id, **json.loads(payload)}
        for txn_id, payload in messages_df.collect()
    ]
    assert {tuple(message) for message in parsed_messages} == {
        tuple(history_df.columns)
    }
    assert_same_rows(
        make_df(spark, parsed_messages, history_df.schema), history_df, tolerance=0
    )


def test_filter_on_decoded_fields_does_not_reparse_json(spark, small_data):
    plan = get_executed_plan(
        validate_messages(read_records(spark, small_data)).filter(
            "reason IS NULL AND amount > 5"
        )
    )
    assert not [
        line for line in plan.splitlines() if " Filter " in line and "from_json" in line
    ]
    assert "EqualTo(topic,transactions)" in plan
