"""Test field passthrough, tick repair, retention and feed consolidation. The corrupted payloads are synthetic."""

from __future__ import annotations

import math

from tests.builders import (
    RESPONSE_SCHEMA,
    TICK_SCHEMA,
    timestamp_at,
    make_message_table,
    make_table,
    make_tick_df,
    make_tick_payload,
    make_tick_table,
    values,
)
from tickloom.jobs import upkeep
from tickloom.operators import decode
from tickloom.sources import TopicFolder


def make_response_table(*bodies: str):
    return make_table(
        (
            (i, 0, "A", timestamp_at(0), timestamp_at(0.25), 200, body)
            for i, body in enumerate(bodies)
        ),
        RESPONSE_SCHEMA,
    )


def test_extra_fields_pass_through_unchanged(query_on):
    body = '{"symbol": "A", "price": " 1e1 ", "timestamp": 7, '
    body += r'"x": 1, "x": [1.10, {"y": null}], "X\"]": "\u00e9", "n": null}'
    fields_df = query_on(
        "quote_passthrough_job",
        poll_responses=make_response_table(body, '{"symbol": "A", "x": 1}'),
    )
    assert values(fields_df, *fields_df.columns[1:]) == [
        ('X"]', "string", "é", None, r'"\u00e9"'),
        ("n", "null", None, None, "null"),
        ("price", "number", None, 10, "10.0"),
        ("symbol", "string", "A", None, '"A"'),
        (
            "timestamp",
            "string",
            timestamp_at(0.25).isoformat(),
            None,
            f'"{timestamp_at(0.25).isoformat()}"',
        ),
        ("x", "array", None, None, '[1.10, {"y": null}]'),
    ]


def test_repaired_messages_are_published_once_and_decode_as_ticks(spark, tmp_path):
    epoch_millis = int(timestamp_at(1.5).timestamp() * 1000)
    repairable = [
        f'{{"SYMBOL": "A", "price": "-1,5", "Price": 9, "timestamp": {epoch_millis}}}',
        '{"symbol": "B", "price": 2, "timestamp": 253402300799999}',
    ]
    unrepairable = [
        '{"symbol": "B", "price": 2, "timestamp": 253402300800000}',
        '{"symbol": "B", "price": 2, "timestamp": 5.0}',
        '{"symbol": "B", "price": 2, "timestamp": "5"}',
        '{"Symbol": "A", "SYMBOL": "A", "price": 1, "timestamp": 5}',
        '{"symbol": null, "Symbol": "A", "price": 1, "timestamp": 5}',
        b"\xff",
        None,
    ]
    messages_df = spark.createDataFrame(
        make_message_table([*repairable, *unrepairable, make_tick_payload("A", 0, 1)])
    )
    tick_topic = TopicFolder(str(tmp_path / "ticks"))
    ledger = upkeep.repair_ledger(str(tmp_path / "ledger"))
    for batch_df in (
        messages_df.filter("message_id % 2 = 0"),
        messages_df.union(messages_df),
    ):
        upkeep.repair_ticks(
            decode.rejected_rows(decode.decode_ticks(batch_df)), tick_topic, ledger
        )

    republished_df = decode.decode_ticks(tick_topic.read(spark))
    assert values(republished_df, "symbol", "price", "unix_millis(event_time)") == [
        ("A", -1.5, epoch_millis),
        ("B", 2, 253402300799999),
    ]
    assert values(ledger.read(spark), "message_id", "status", "repairs") == [
        (0, "repaired", ["field_case", "decimal_comma", "epoch_millis"]),
        (1, "repaired", ["epoch_millis"]),
        *((message_id, "parked", None) for message_id in range(2, 9)),
    ]
    assert values(ledger.read(spark).filter("message_id = 7"), "payload") == [
        (b"\xff",)
    ]


def test_expiry_is_idempotent_and_merges_late_ticks(spark, tmp_path):
    rows = [
        (5, "A", 1, timestamp_at(-30), timestamp_at(-9)),
        (5, "A", 1, timestamp_at(-30), timestamp_at(-9)),
        (6, "A", 3, timestamp_at(-0.000001), timestamp_at(4)),
    ]
    rows += [
        (7, "A", math.nan, timestamp_at(-5), timestamp_at(0)),
        (8, "A", 1, None, timestamp_at(-1)),
    ]
    rows += [
        (9, None, 1, None, timestamp_at(0)),
        (10, "A", 7, timestamp_at(0), timestamp_at(0)),
    ]
    archive = upkeep.tiered_archive(str(tmp_path))
    for batch_id, ticks_df in enumerate(
        [
            spark.createDataFrame(make_table(rows, TICK_SCHEMA)),
            make_tick_df(spark, [("A", -7, 2)]),
        ]
    ):
        upkeep.fill_archive(ticks_df, archive, str(batch_id))
        upkeep.expire_ticks(spark, archive, timestamp_at(0))
    upkeep.expire_ticks(spark, archive, timestamp_at(0))
    retained_df = archive.read(spark)
    assert values(
        retained_df,
        "tick_id",
        "tier",
        "event_time",
        "arrived_at",
        "tick_count",
        "price",
        "std_price",
    ) == [
        (0, "summary", timestamp_at(-30), timestamp_at(4), 3, 2, 1),
        (9, "raw", None, timestamp_at(0), 1, 1, None),
        (10, "raw", timestamp_at(0), timestamp_at(0), 1, 7, None),
    ]


def test_reference_price_is_median_of_latest_quote_per_feed(query_on):
    prices_df = query_on(
        "feed_consolidation_job",
        poll_responses=make_response_table(
            '{"symbol": "A", "price": 9}', '{"symbol": "A", "price": 4}'
        ),
        tick_messages=make_message_table(
            make_tick_payload("A", *quote) for quote in ((0.9, 5), (0.1, 9), (1, 1))
        ),
        price_ticks=make_tick_table(
            [("A", 0.5, 2), ("A", 0.999999, 0), ("A", 1.5, 3), ("A", 2, 8)]
        ),
    )
    assert values(prices_df, *prices_df.columns[1:]) == [
        (timestamp_at(0), 4, 5, 2, 3, 4, 0.75),
        (timestamp_at(1), None, 1, 3, 2, 2, 1),
        (timestamp_at(2), None, None, 8, 1, 8, 0),
    ]
