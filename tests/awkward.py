"""Generate small test tables full of edge cases. All accounts, payments and corrupt payloads are synthetic."""

import math
import random
from decimal import Decimal

from tellerwatch.sources.training_csv import HEADER as CSV_HEADER
from tests.support import DAY, HEADER, at, encode_avro_body

# (version, deployed, scales, centre 0, centre 1). Covers a zero scale, swapped clusters and tied deployment times.
MODELS = [
    (9, at(DAY + 30), 1.1, 4000.0, 0.25, 0.9, 0.7, 0.2, 4.0, 4.1, 1.1),
    (1, at(40), 1.3, 4500.0, 0.0, 0.8, 0.6, 0.0, 4.0, 4.2, 0.0),
    (2, at(3_600), 1.1, 3800.0, 0.3, 4.2, 4.4, 1.1, 1.0, 0.7, 0.2),
    (5, at(3_600), 1.2, 4100.0, 0.2, 0.9, 0.7, 0.2, 3.1, 3.3, 2.4),
]

_ACCOUNTS = [f"account-{number:06d}" for number in range(40)]
_EDGE_CASE_ACCOUNTS = [
    "",
    "ACCOUNT-000001",
    "account-000001 ",
    "account-000001\n",
    "account-１２３４５６",
    "￮",
    "\U0001f4b8",
]
_TYPES = ["transfer", "payment", "deposit", "purchase"]
_EDGE_CASE_TYPES = [
    "",
    "Transfer",
    " payment",
    "refund, partial",
    "other",
    "all",
    "送金",
    "x" * 70,
    "é" * 9_000,
]
_EDGE_CASE_STATUSES = ["", "FAILED", "failed ", "pending"]
_EDGE_CASE_AMOUNTS = [
    0.0,
    -0.0,
    -9_000.0,
    -0.005,
    10.0,
    5_000.0,
    5_000.5,
    5_001.0,
    10_000.0,
    2.675,
    1.005,
    1 / 3,
    1e-7,
]
_NOT_FINITE = [math.nan, math.inf, -math.inf]
_EDGE_CASE_TIMES = [
    "",
    "unknown",
    "2025-02-30 01:00:00",
    "2025-03-08 24:00:00",
    "2025-03-08 00:00:60",
    "2025-03-08",
    "2025-03-08 00:00:01.1234567",
    " 2025-03-08 00:00:01",
    "2025-03-08T00:00:01+25:00",
    "2025-03-08T05:30:01.5+05:30",
    "2025-03-07T23:00:02-01:00",
    "2025-03-08T00:00:03Z",
    "2025-03-09 02:30:00",
]


def _maybe_edge_case(rng, default, edge_cases, share=0.1):
    return rng.choice(edge_cases) if rng.random() < share else default


def _random_event_seconds(rng):
    """Return a random event time. Values cluster around a few times, hit window boundaries and span midnight."""
    base_seconds = rng.choice([0, 0, 3_600, 7_200, DAY - 60, DAY, DAY + 3_600, 3 * DAY])
    boundary_offset = 30 * rng.randrange(5) + rng.choice([0, 0, 0.000001, -0.000001])
    return base_seconds + _maybe_edge_case(
        rng, round(rng.uniform(0, 200), 6), [boundary_offset], share=0.35
    )


def _generate_transactions(rng, count):
    """Generate null-free transactions with times in seconds. A third share one sender, and many are duplicates."""
    transactions = []
    for number in range(count):
        transaction = [
            _maybe_edge_case(
                rng, f"id-{number}", ["", "ID-1", "id-1 ", "popular"], share=0.08
            ),
            _random_event_seconds(rng),
            _maybe_edge_case(
                rng,
                round(rng.uniform(10, 7_000), 2),
                _EDGE_CASE_AMOUNTS + _NOT_FINITE,
                share=0.15,
            ),
            (
                _ACCOUNTS[7]
                if number % 3 == 0
                else _maybe_edge_case(rng, rng.choice(_ACCOUNTS), _EDGE_CASE_ACCOUNTS)
            ),
            _maybe_edge_case(rng, rng.choice(_ACCOUNTS), _EDGE_CASE_ACCOUNTS),
            _maybe_edge_case(rng, rng.choice(_TYPES), _EDGE_CASE_TYPES),
            _maybe_edge_case(
                rng, _maybe_edge_case(rng, "completed", ["failed"]), _EDGE_CASE_STATUSES
            ),
        ]
        if transactions and rng.random() < 0.15:
            changed_index, original = rng.randrange(14), rng.choice(transactions)
            transaction = [
                transaction[index] if index == changed_index else value
                for index, value in enumerate(original)
            ]
        transactions.append(transaction)
    return transactions


def _inject_nulls(rng, fields):
    return [_maybe_edge_case(rng, value, [None], share=0.04) for value in fields]


def _random_arrival_time(rng, seconds):
    return at(
        seconds
        + _maybe_edge_case(rng, 1.0, [-3.0, 10.0, 10.000001, 95.0, DAY], share=0.3)
    )


def _random_timestamp_string(rng, seconds):
    return _maybe_edge_case(
        rng, f"{at(seconds):%Y-%m-%d %H:%M:%S.%f}", _EDGE_CASE_TIMES
    )


def _number_and_shuffle(rng, rows):
    """Assign non-contiguous sequence numbers, roughly ordered by the first field, then shuffle the rows."""
    sorted_rows = sorted(
        rows,
        key=lambda row: row[0].timestamp()
        + _maybe_edge_case(rng, 0, [-DAY, DAY], share=0.02),
    )
    numbered_rows = [(3 * index - 100, *row) for index, row in enumerate(sorted_rows)]
    return rng.sample(numbered_rows, len(numbered_rows))


def _generate_feed(rng):
    rows = [
        (
            _random_arrival_time(rng, seconds),
            *_inject_nulls(rng, [txn_id, at(seconds), *rest]),
        )
        for txn_id, seconds, *rest in _generate_transactions(rng, 600)
    ]
    null_timestamp_day_row = (
        at(5 * DAY),
        "untimed",
        None,
        50.0,
        _ACCOUNTS[1],
        _ACCOUNTS[2],
        "payment",
        "completed",
    )
    return _number_and_shuffle(rng, [*rows, null_timestamp_day_row])


def _corrupt_payload(rng, payload):
    return [
        None,
        b"",
        payload[:3],
        HEADER,
        payload[: rng.randrange(6, len(payload))],
        payload[:-1],
        payload[:-1] + b"\xff",
        payload + encode_avro_body("appended"),
        b"\x81\xff\x00\x00\x02" + payload[5:],
        HEADER + b"\x01" + payload[6:],
        HEADER + b"\xfe\xff\xff\xff\x7f" + payload[6:],
        HEADER + bytes([payload[5] | 128, 128, 0]) + payload[6:],
        b'{"ping": 1}',
    ]


def _generate_messages(rng):
    rows = []
    for txn_id, seconds, amount, *rest in _generate_transactions(rng, 500):
        amount = _maybe_edge_case(rng, amount, [2.5e16, 1e12, 2e12, 9.5e15], share=0.03)
        payload = HEADER + encode_avro_body(
            txn_id, _random_timestamp_string(rng, seconds), amount, *rest
        )
        key = _maybe_edge_case(rng, txn_id.encode(), [None, b"other", b"\xff"])
        rows.append(
            (
                _random_arrival_time(rng, seconds),
                key,
                _maybe_edge_case(
                    rng, payload, _corrupt_payload(rng, payload), share=0.15
                ),
            )
        )
    tombstone_only_day_row = (at(6 * DAY), b"gone", None)
    return _number_and_shuffle(rng, [*rows, tombstone_only_day_row])


def _generate_outbox(rng):
    transactions = _generate_transactions(rng, 200)
    return [
        _inject_nulls(rng, [txn_id, _random_timestamp_string(rng, seconds), *rest])
        for txn_id, seconds, *rest in transactions
    ] * 2


def _generate_csv_lines(rng):
    lines = [CSV_HEADER]
    for txn_id, seconds, amount, *rest in _generate_transactions(rng, 400):
        amount = _maybe_edge_case(
            rng,
            repr(amount),
            ["12,50", "$12.5", "1e3", "+.5", "7.", " 7", "1e999", "5d", "0x10"],
        )
        fields = _inject_nulls(
            rng, [txn_id, _random_timestamp_string(rng, seconds), amount, *rest]
        )
        fields = [(field or "").strip("\n") for field in fields]
        fields = [
            f'"{field}"' if "," in field or rng.random() < 0.05 else field
            for field in fields
        ]
        line = ",".join(fields)
        malformed_lines = [
            "",
            " ",
            CSV_HEADER,
            ",".join(fields[:3]),
            line + ",spare",
            line + "," * 21_000,
        ]
        lines.append(_maybe_edge_case(rng, line, malformed_lines))
    return [
        (number, f"export-{number % 2}.csv", line) for number, line in enumerate(lines)
    ]


def _generate_archive(rng, feed):
    rows_by_id = {}
    for txn_id, seconds, amount, *rest in _generate_transactions(rng, 500):
        decimal_amount = Decimal(f"{amount:.2f}") if math.isfinite(amount) else None
        rows_by_id[txn_id] = (
            txn_id,
            *_inject_nulls(rng, [at(round(seconds, 3)), decimal_amount, *rest]),
        )
    for _, _, txn_id, event_time, amount, *rest in feed[:60]:
        if txn_id and event_time and amount and math.isfinite(amount):
            truncated_time = event_time.replace(
                microsecond=event_time.microsecond // 1000 * 1000
            )
            rows_by_id[txn_id] = (
                txn_id,
                truncated_time,
                Decimal(f"{amount:.2f}"),
                *rest,
            )
    return list(rows_by_id.values())


def _generate_alerts(rng, archive):
    alerts = [("not archived", at(5))]
    for txn_id, event_time, *_ in rng.sample(archive, 35):
        for _ in range(rng.choice([1, 1, 2, 4])):
            delay = rng.choice([-10.001, -10, 0.5, 0.5, 42, 600, 600.001, 9_000])
            alerts.append((txn_id, (event_time or at(0)) + (at(delay) - at(0))))
    return alerts


def _random_metric_rows(rng):
    values = [
        None,
        0,
        1,
        2,
        3,
        8,
        59,
        60,
        200,
        999,
        1_000,
        3_599,
        3_600,
        999_950,
        1_000_000,
        2**31 - 1,
        -1,
        -790,
    ]
    return [
        (at(rng.uniform(0, 3 * 3_600)), *rng.choices(values, k=7)) for _ in range(300)
    ]


def tables(seed=7):
    rng = random.Random(seed)
    feed = _generate_feed(rng)
    archive = _generate_archive(rng, feed)
    return {
        "txn_feed": feed,
        "topic_messages": _generate_messages(rng),
        "txn_outbox": _generate_outbox(rng),
        "training_lines": _generate_csv_lines(rng),
        "txn_archive": archive,
        "alert_log": _generate_alerts(rng, archive),
        "metrics_log": _random_metric_rows(rng),
        "saved_models": MODELS,
    }
