"""Small test tables made up mostly of edge cases. All data, including the corrupted text, is synthetic."""

import json
import math
import random
from pathlib import Path

from riskloom.schema import MONEY_FIELDS, PAYMENT_FIELDS
from tests.support import (
    CSV_HEADER,
    make_timestamp,
    make_csv_line,
    export,
    make_payment,
    make_topic_record,
    make_registered_model,
    make_label_event,
    write_tables,
)

# The last two names sort differently by code point than by UTF-16 code unit.
EDGE_CASE_NAMES = [
    None,
    "",
    " C1",
    "C1 ",
    "c1",
    "C1",
    "C2",
    "it's",
    "x" * 2000,
    "Ｃ",
    "\U0001d402",
]
EDGE_CASE_TYPES = [
    None,
    "",
    "DEBIT",
    "debit",
    "DÉBIT",
    "DEBIT ",
    "a`b.c'\\",
    "TRANSFER",
]
EDGE_CASE_AMOUNTS = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    0.0,
    -12.5,
    100.0,
    87_000_000.0,
]


def _make_random_payment(rng: random.Random) -> dict:
    def sample_account(hot_key: str) -> str | None:
        return hot_key if rng.random() < 1 / 3 else rng.choice(EDGE_CASE_NAMES)

    def sample_amount() -> float | None:
        return (
            rng.choice(EDGE_CASE_AMOUNTS)
            if rng.random() < 0.15
            else round(rng.expovariate(1 / 90), 2)
        )

    return make_payment(
        step=rng.choice([None, -30, -1, 0, 1, 1, 1, 24, 25, 169, 720]),
        type=rng.choice(EDGE_CASE_TYPES),
        nameOrig=sample_account("C-hot"),
        nameDest=sample_account("M-hot"),
        isFraud=rng.choice([None, -1, 2, 1, 1, 0, 0, 0, 0, 0]),
        isFlaggedFraud=rng.choice([None, 2, 1, 0, 0]),
        **{field: sample_amount() for field in MONEY_FIELDS},
    )


def _make_history_rows(rng: random.Random) -> list[dict]:
    rows = []
    for txn_id in rng.sample(range(-50, 5000), 600):
        # Use few distinct timestamps to produce ties and payments exactly an hour or a day apart.
        day = rng.choice([-1, 0, 1, 14, 21, 26])
        hour = rng.choice([0, 0, 1, 23])
        event_time = make_timestamp(
            days=day, hours=hour, microseconds=rng.choice([0, 0, -1, 1, 1_800_000_000])
        )
        arrived_at = make_timestamp(
            days=day, hours=hour, minutes=rng.choice([0, 0, 1, 60, 120, 3000])
        )
        rows.append(
            _make_random_payment(rng)
            | {
                "txn_id": txn_id,
                "event_time": None if rng.random() < 0.05 else event_time,
                "arrived_at": arrived_at,
            }
        )
    return [*rows, {"txn_id": 2**62, "arrived_at": make_timestamp(days=3)}]


def _make_csv_lines() -> list[dict]:
    numbers = [
        "",
        " ",
        " 7 ",
        "+7",
        "007",
        "-0",
        "7.0",
        "7.",
        ".5",
        "1e3",
        "1e999",
        "NaN",
        "Infinity",
        "0x10",
        "7d",
    ]
    numbers += [
        '"12,50"',
        '"7"',
        "\t7",
        "٧",
        "2147483648",
        "-24",
        "9223372036854775808",
        "1_000",
        "n/a",
    ]
    quoted_line = ",".join(
        f'"{cell}"'
        for cell in make_payment(type="", nameOrig='say ""hi"", ok').values()
    )
    return [
        *export(
            1,
            CSV_HEADER,
            make_csv_line(),
            make_csv_line(),
            "",
            make_csv_line(type="", nameOrig="", nameDest=" M1 ", amount=150.0),
        ),
        *export(
            2,
            CSV_HEADER,
            *(make_csv_line(step=n) for n in numbers),
            *(make_csv_line(newbalanceDest=n) for n in numbers),
        ),
        *export(
            3,
            CSV_HEADER,
            CSV_HEADER,
            make_csv_line()[:20],
            make_csv_line() + ",surplus",
            " ",
            ",,,,,,,,,,",
            quoted_line,
        ),
        *export(
            4,
            ",".join(reversed(PAYMENT_FIELDS)),
            "0,1,5,4,M2,3,2,C2,500,DÉBIT,30",
            "x,0,5,4,M2,3,2,C2,,DEBIT,1",
        ),
        *export(
            5,
            f"amount,memo,{CSV_HEADER},ref",
            f'oops,"a, ""b"" {"long " * 5000}",{make_csv_line()},4000000000',
        ),
        *export(6, CSV_HEADER.replace("isFraud,", "isfraud,"), make_csv_line()),
        *export(7, CSV_HEADER),
        *export(8, "", make_csv_line()),
        *export(9, CSV_HEADER, make_csv_line())[1:],
        *export(
            -10,
            ",".join(f'"{name}"' for name in PAYMENT_FIELDS),
            make_csv_line(step=-24, nameOrig='"C,1"', isFraud=1),
        ),
    ]


def _records(rng: random.Random) -> list[dict]:
    valid_json = json.dumps(make_payment()).encode()
    payloads = [None, b"", b" ", b"null", b"42", b"[]", b"{}"]
    payloads += [
        valid_json[:-1],
        valid_json + b" x",
        valid_json + valid_json,
        b"[" + valid_json + b"]",
    ]
    payloads += [
        b"\xff" + valid_json,
        valid_json.replace(b"C1", b"C\xff"),
        b" \n" + valid_json + b"\n",
    ]
    payloads += [
        make_payment(step=value)
        for value in ("7", 7.5, 7.0, True, 2**31, [1], {"step": 1})
    ]
    payloads += [
        make_payment(amount=value)
        for value in ("1.5", "NaN", "", False, 7, 10**30, 100.0)
    ]
    payloads += [
        make_payment(fee={"amount": "x"}),
        {"Amount": 3.0},
        make_payment(nameOrig='NaN "\\ \n é', amount=math.nan),
    ]
    payloads += [_make_random_payment(rng) for _ in range(400)]

    offsets = sorted(rng.sample(range(900), len(payloads) - 4)) + [
        4096,
        2**22 - 1,
        2**22,
        2**40,
    ]
    records = [
        make_topic_record(
            offset,
            payload,
            msg_partition=rng.choice([0, 0, 1, 7]),
            msg_time=make_timestamp(hours=rng.randrange(-3, 40)),
        )
        for offset, payload in zip(offsets, payloads)
    ]
    records += rng.choices(records, k=60)
    records += [
        make_topic_record(offset, make_payment(amount=900.0), topic="Transactions")
        for offset in offsets[:20]
    ]
    rng.shuffle(records)
    return records


def write_edge_case_tables(output_dir: Path) -> str:
    rng = random.Random(7)
    models = [
        make_registered_model(
            9, make_timestamp(hours=30), w_orig=-0.03125, w_dest=0.015625
        ),
        make_registered_model(2, make_timestamp(hours=0), intercept=3.0),
        make_registered_model(4, make_timestamp(hours=20), w_amount=0.0),
        make_registered_model(5, make_timestamp(hours=10)),
    ]
    history = _make_history_rows(rng)
    records = _records(rng)
    label_events = [
        make_label_event(
            label_id,
            record["msg_offset"],
            rng.choice([0, 0, 1, 1, 2, None]),
            msg_partition=record["msg_partition"],
            labelled_at=make_timestamp(days=rng.randrange(-1, 4)),
        )
        for label_id, record in enumerate(rng.choices(records, k=700))
    ]
    sources = {
        "txn_history": history,
        "txn_csv_lines": _make_csv_lines(),
        "txn_messages": records,
    }
    return write_tables(
        output_dir, **sources, scoring_models=models, label_events=label_events
    )


def write_empty_tables(output_dir: Path) -> str:
    return write_tables(output_dir, scoring_models=[make_registered_model(1)])
