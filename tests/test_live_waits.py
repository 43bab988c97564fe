from __future__ import annotations

from random import Random

from tests.builders import (
    TICK_SCHEMA,
    timestamp_at,
    make_drain_options,
    make_table,
    values,
)
from tickloom.jobs.waits import publish_live_waits
from tickloom.operators.live_waits import waits_in_arrival_order
from tickloom.sources import Console, TopicFolder


def reference_waits(quotes: list[tuple[str, int, int]]) -> list[tuple]:
    buffered_ids, waits = set(), [([], []) for _ in quotes]
    for tick_id, (symbol, seconds, _) in enumerate(quotes):
        buffered_ids = {
            prev_id
            for prev_id in buffered_ids
            if quotes[prev_id][0] != symbol or seconds <= quotes[prev_id][1] + 20
        }
        for prev_id in (
            prev_id for prev_id in buffered_ids if quotes[prev_id][0] == symbol
        ):
            for a, b in ((prev_id, tick_id), (tick_id, prev_id)):
                if (
                    0 < quotes[b][1] - quotes[a][1] <= 20
                    and quotes[b][2] != quotes[a][2]
                ):
                    waits[a][quotes[b][2] < quotes[a][2]].append(
                        (quotes[b][1] - quotes[a][1]) * 10**6
                    )
        buffered_ids.add(tick_id)
    return [
        (
            i,
            *(min(candidates, default=None) for candidates in by_direction),
            i in buffered_ids,
        )
        for i, by_direction in enumerate(waits)
    ]


def test_chunked_waits_match_sequential_reference(spark, small_pieces):
    rng = Random(1)
    offsets = [0] * 30 + [-3, 5, -19, -20, -21, 20, 21, -90, 150]
    quotes = [
        (rng.choice("AAAAB"), i // 3 + rng.choice(offsets), rng.randrange(9))
        for i in range(700)
    ]
    rows = (
        (i, symbol, price, timestamp_at(seconds), timestamp_at(i // 7))
        for i, (symbol, seconds, price) in enumerate(quotes)
    )
    waits_df = waits_in_arrival_order(
        spark.createDataFrame(make_table(rows, TICK_SCHEMA))
    )
    assert values(
        waits_df, "tick_id", "higher_micros", "lower_micros", "is_remembered"
    ) == reference_waits(quotes)


def test_live_waits_are_emitted_immediately_and_on_update(spark, tmp_path, feed):
    higher_topic = TopicFolder(str(tmp_path / "higher"))
    lower_topic = TopicFolder(str(tmp_path / "lower"))
    batches = [
        [("A", 10, 5), ("A", 12, 4), ("FUTURE", 86400, 1)],
        [("A", 30, 6), ("A", 9, 4.5)],
    ]
    for arrival, quotes in enumerate(batches):
        feed.send_ticks(*quotes, arrival=arrival)
        publish_live_waits(
            spark,
            feed.topic,
            higher_topic,
            lower_topic,
            Console(),
            make_drain_options(tmp_path),
        ).run()
    higher_waits, lower_waits = (
        values(
            topic.read(spark),
            "message_id",
            f"double(get_json_object(string(payload), '$.{direction}_window'))",
        )
        for direction, topic in (("higher", higher_topic), ("lower", lower_topic))
    )
    assert higher_waits == [(0, 20), (1, 18), (1, 20), (2, 20), (3, 20), (4, 1)]
    assert lower_waits == [(0, 2), (1, 20), (2, 20), (3, 20), (4, 3)]
