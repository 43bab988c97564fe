"""Tests for record decoding and rejection reasons. All malformed payloads are synthetic."""

from __future__ import annotations

import json
import math

from tests.builders import timestamp_at, make_message_table, make_tick_df, values
from tickloom.operators import decode
from tickloom.operators.documents import find_unroutable
from tickloom.operators.encode import tick_messages
from tickloom.schemas import POLL_RESPONSE


def make_tick_json(
    symbol: str = '"A"',
    price: str = "1.5",
    timestamp: str = '"2026-03-17T00:00:01+00:00"',
) -> str:
    return f'{{"symbol": {symbol}, "price": {price}, "timestamp": {timestamp}}}'


ACCEPTED_TICKS = {
    make_tick_json(): ("A", 1.5, timestamp_at(1)),
    make_tick_json(timestamp='"2026-03-17T00:00:01.000001Z"'): (
        "A",
        1.5,
        timestamp_at(1.000001),
    ),
    make_tick_json(timestamp='"2026-03-17T00:00:01.25"'): (
        "A",
        1.5,
        timestamp_at(1.25),
    ),
    make_tick_json(timestamp='"2026-03-17T07:00:01+07:00"'): (
        "A",
        1.5,
        timestamp_at(1),
    ),
    make_tick_json(timestamp='"2026-03-17T00:01Z"'): ("A", 1.5, timestamp_at(60)),
    make_tick_json(timestamp='"20260317T000100Z"'): ("A", 1.5, timestamp_at(60)),
    make_tick_json(timestamp='"20260317T0131+0130"'): ("A", 1.5, timestamp_at(60)),
    make_tick_json(timestamp='"2026-03-17T00:00:01,25Z"'): (
        "A",
        1.5,
        timestamp_at(1.25),
    ),
    make_tick_json(timestamp='"2028-02-29T00:00:00Z"'): (
        "A",
        1.5,
        timestamp_at(714 * 86400),
    ),
    make_tick_json(price='"12.5"'): ("A", 12.5, timestamp_at(1)),
    make_tick_json(price='" 1e2 "'): ("A", 100.0, timestamp_at(1)),
    make_tick_json(price="-3E-2"): ("A", -0.03, timestamp_at(1)),
    make_tick_json(price="0"): ("A", 0.0, timestamp_at(1)),
    make_tick_json(symbol='""'): ("", 1.5, timestamp_at(1)),
    make_tick_json(symbol='" a\\"\\u00e9, "'): (' a"é, ', 1.5, timestamp_at(1)),
    '\n{"x": {"price": 9}, "timestamp":"2026-03-17T00:00:01Z",\t"price":1.5, "symbol":"A"} ': (
        "A",
        1.5,
        timestamp_at(1),
    ),
}

REJECTED_TICKS = {
    "empty": [None, b""],
    "malformed": [
        make_tick_json() + ',{"_end":true}] junk',
        "not json",
        " ",
        "null",
        make_tick_json()[:-1],
        make_tick_json() + "x",
        make_tick_json() + make_tick_json(),
        f"{make_tick_json()},{make_tick_json()}",
        f"[{make_tick_json()}]",
        make_tick_json().replace('"', "'"),
        make_tick_json().encode().replace(b"A", b"\xff"),
        make_tick_json(price="01"),
    ],
    "no_symbol": [
        "{}",
        make_tick_json(symbol="null"),
        make_tick_json(symbol="7"),
        make_tick_json(symbol='["A"]'),
        make_tick_json().replace("sy", "Sy"),
    ],
    "no_price": [make_tick_json(price="null"), '{"symbol": "A"}'],
    "bad_price": [
        make_tick_json(price=price)
        for price in (
            '"abc"',
            '"12,5"',
            '""',
            '"1f"',
            '"0x1p3"',
            '"Infinity"',
            "NaN",
            "1e999",
            "true",
            "[1]",
        )
    ],
    "no_timestamp": [make_tick_json(timestamp="null")],
    "bad_timestamp": [
        make_tick_json(timestamp=timestamp)
        for timestamp in (
            '"now"',
            "1773705601",
            '"2026"',
            '"2026-02-30T00:00:00Z"',
            '"2026-03-17T25:00:00+00:00"',
        )
    ],
}


def make_messages_df(spark, payloads):
    return spark.createDataFrame(make_message_table(payloads))


def test_accepts_valid_tick_format_variants(spark):
    decoded_df = decode.decode_ticks(make_messages_df(spark, ACCEPTED_TICKS))
    actual = values(
        decode.message_ticks(decoded_df), "tick_id", "symbol", "price", "event_time"
    )
    assert actual == [(i, *fields) for i, fields in enumerate(ACCEPTED_TICKS.values())]
    assert decode.rejected_rows(decoded_df).isEmpty()


def test_rejects_invalid_ticks_with_first_matching_reason(spark):
    cases = [
        (payload, reason)
        for reason, payloads in REJECTED_TICKS.items()
        for payload in payloads
    ]
    decoded_df = decode.decode_ticks(
        make_messages_df(spark, [payload for payload, _ in cases])
    )
    actual = values(decode.rejected_rows(decoded_df), "message_id", "reason")
    assert [(cases[i][0], reason) for i, reason in actual] == cases
    assert decode.accepted_rows(decoded_df).isEmpty()


def test_decodes_and_validates_poll_responses(spark):
    quote = '{"symbol":"A","price":"12.50000000"}'
    cases = [
        (200, quote, None),
        (399, '{"price": 12.5, "symbol": "A", "timestamp": "ignored"}', None),
        (None, quote, "no_response"),
        (400, quote, "http_error"),
        (200, None, "malformed"),
        (200, "<html>", "malformed"),
        (200, f"[{quote}]", "malformed"),
        (200, '{"symbol":1,"price":"1"}', "unexpected_format"),
        (200, '{"symbol":"A","price":null}', "unexpected_format"),
        (200, '{"symbol":"A","price":"NaN"}', "bad_price"),
    ]
    rows = [
        (i, 1, "B", timestamp_at(0), timestamp_at(1), status, body)
        for i, (status, body, _) in enumerate(cases)
    ]
    decoded_df = decode.decode_responses(spark.createDataFrame(rows, POLL_RESPONSE))
    assert values(decoded_df, "response_id", "reason") == [
        (i, case[2]) for i, case in enumerate(cases)
    ]
    assert (
        values(decode.response_ticks(decoded_df), "symbol", "price", "event_time")
        == [("A", 12.5, timestamp_at(1))] * 2
    )


def test_invalid_stats_entry_does_not_affect_other_entries(spark):
    valid_entry = {"window": "1m", "avg_price": 2, "std_price": 0.5}
    entries = [
        None,
        {"window": "30s", "avg_price": "high", "std_price": 1},
        valid_entry,
        {},
    ]
    payloads = [
        json.dumps({"timestamp": "never", "stats": entries}),
        json.dumps(
            {
                "timestamp": "2026-03-17T00:01:00.000Z",
                "symbol": "A",
                "stats": [valid_entry],
            },
            separators=",:",
        ),
        json.dumps({"symbol": "A", "stats": "none"}),
        '{"symbol":"A","stats":[{"window":"1m"}',
    ]
    unpacked_df = decode.unpack_stats(
        decode.decode_stats(make_messages_df(spark, payloads))
    )
    assert values(unpacked_df, *unpacked_df.drop("appended_at").columns) == [
        (0, 2, None, None, "30s", None, 1.0),
        (0, 3, None, None, "1m", 2.0, 0.5),
        (0, 4, None, None, None, None, None),
        (1, 1, timestamp_at(60), "A", "1m", 2.0, 0.5),
    ]


def test_reports_reason_for_each_unroutable_entry(spark):
    entries = [{"window": "1m"}, None, {"zscore_price": 1}, {"window": "1M"}]
    payloads = [
        json.dumps({"z_scores": scores}) for scores in (entries, [], {"window": "1m"})
    ] + ["[]"]
    unroutable_df = find_unroutable(
        decode.decode_zscores(make_messages_df(spark, payloads))
    )
    assert values(unroutable_df, *unroutable_df.columns) == [
        (0, 2, "null_entry", None),
        (0, 3, "no_window", None),
        (0, 4, "unknown_window", "1M"),
        (1, 0, "no_scores", None),
        (2, 0, "no_scores", None),
        (3, 0, "malformed", None),
    ]


def test_tick_encoding_round_trips(spark):
    quotes = [
        ("A", 1.25, 0.1 + 0.2),
        (' "é\n', 1, -5e-324),
        ("", -57 * 365 * 86400 + 0.5, math.pi * 1e300),
    ]
    encoded_df = tick_messages(make_tick_df(spark, quotes))
    payloads = [
        json.loads(text) for _, text in values(encoded_df, "message_id", "value")
    ]
    assert list(payloads[0]) == ["symbol", "price", "timestamp"]
    assert [payload["timestamp"] for payload in payloads] == [
        timestamp_at(seconds).isoformat() for _, seconds, _ in quotes
    ]
    decoded_df = decode.decode_ticks(
        encoded_df.selectExpr("message_id", "binary(value) AS payload")
    )
    assert values(decoded_df, "message_id", "symbol", "event_time", "price") == [
        (i, symbol, timestamp_at(seconds), price)
        for i, (symbol, seconds, price) in enumerate(quotes)
    ]
