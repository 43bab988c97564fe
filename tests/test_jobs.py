"""Tests for job behaviour across micro-batches."""

from __future__ import annotations

import os
import threading
from dataclasses import dataclass

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from tests.builders import (
    DOCUMENT_SCHEMA,
    TopicFeeder,
    timestamp_at,
    make_drain_options,
    published,
    make_stats_payload,
    make_table,
    make_tick_df,
    make_tick_payload,
    values,
    make_zscore_payload,
)
from tickloom import schemas
from tickloom.jobs import ingest, monitoring, scores, stats, store, waits
from tickloom.ladder import WindowSet
from tickloom.operators.documents import compact
from tickloom.operators.moving import moving_stats
from tickloom.operators.zscore import zscores
from tickloom.sources import Console, DocumentFolder, Folder, Sink, TopicFolder
from tickloom.streaming.runner import StreamingJob
from tickloom.streaming.windows import apply_watermark, with_is_closed

WINDOW_SET = WindowSet.of("30s", "1m")

# Synthetic truncated JSON payload.
MALFORMED_PAYLOAD = '{"symbol": "A", "pri'


@dataclass
class FailOnceSink(Sink):
    sink: Sink
    has_failed: bool = False

    def write(self, df: DataFrame, batch_id: str) -> None:
        if not self.has_failed:
            self.has_failed = True
            raise OSError("the sink is down")
        self.sink.write(df, batch_id)


@dataclass
class StopOnWriteSink(Sink):
    stop: threading.Event

    def write(self, df: DataFrame, batch_id: str) -> None:
        self.stop.set()


@pytest.fixture
def output(tmp_path) -> TopicFolder:
    return TopicFolder(str(tmp_path / "output"))


@pytest.fixture
def quarantine(tmp_path) -> Folder:
    return ingest.message_quarantine(str(tmp_path / "quarantine"))


def test_late_tick_is_excluded_only_from_closed_windows(
    spark, tmp_path, feed, output, quarantine
):
    job = stats.publish_stats(
        spark, feed.topic, output, quarantine, make_drain_options(tmp_path), WINDOW_SET
    )
    feed.send(
        make_tick_payload("A", 1, 2), MALFORMED_PAYLOAD, make_tick_payload("B", 40, 1)
    )
    job.run()
    first_message = {
        "timestamp": "2026-03-17T00:00:30.000Z",
        "symbol": "A",
        "stats": [{"window": "30s", "avg_price": 2}],
    }
    assert published(spark, output) == [first_message]

    feed.send_ticks(("A", 2, 4), ("B", 70, 1))
    job.run()
    minute_stats = {"window": "1m", "avg_price": 3, "std_price": 2**0.5}
    assert [
        message["stats"]
        for message in published(spark, output)
        if message["symbol"] == "A"
    ] == [
        first_message["stats"],
        [minute_stats],
    ]
    assert values(quarantine.read(spark), "reason", "string(payload)") == [
        ("late", make_tick_payload("A", 2, 4)),
        ("malformed", MALFORMED_PAYLOAD),
    ]


def test_job_reads_topic_once_and_handles_pre_epoch_timestamps(
    spark, tmp_path, feed, output, quarantine
):
    pre_epoch_offset = -60 * 365 * 86400
    feed.send(
        make_tick_payload("A", pre_epoch_offset, 2),
        make_tick_payload("A", pre_epoch_offset + 40, 1),
        MALFORMED_PAYLOAD,
    )
    (query,) = stats.publish_stats(
        spark, feed.topic, output, quarantine, make_drain_options(tmp_path), WINDOW_SET
    ).run()
    assert sum(progress.numInputRows for progress in query.recentProgress) == 3
    assert [message["timestamp"] for message in published(spark, output)] == [
        "1966-04-01T00:00:30.000Z"
    ]


def test_job_without_quarantine_logs_late_tick_count(spark, tmp_path, feed, caplog):
    job = scores.write_tick_zscores(
        spark, feed.topic, Console(), make_drain_options(tmp_path), WINDOW_SET
    )
    for quotes in (
        [("A", 1, 1), ("A", 40, 1)],
        [("A", 2, 1), ("B", 30.5, 1), ("B", 31, 1)],
    ):
        feed.send_ticks(*quotes)
        job.run()
    assert [
        record.args[0] for record in caplog.records if "too late" in record.message
    ] == [2]


def test_rejects_batch_limit_when_it_would_change_results(
    spark, tmp_path, feed, output, quarantine
):
    with pytest.raises(ValueError, match="drain it"):
        stats.publish_stats(
            spark,
            feed.topic,
            output,
            quarantine,
            make_drain_options(tmp_path, drain=False, batch_limit=1),
        )
    with pytest.raises(ValueError, match="order of arrival"):
        stats.drop_late_ticks(
            spark,
            feed.topic,
            stats.strict_stats_table("unused"),
            make_drain_options(tmp_path, batch_limit=1),
        )


def test_failed_final_flush_is_retried_before_new_input(
    spark, tmp_path, feed, output, quarantine
):
    lower_topic = TopicFolder(str(tmp_path / "lower"))
    job = waits.publish_waits(
        spark,
        feed.topic,
        output,
        FailOnceSink(lower_topic),
        quarantine,
        make_drain_options(tmp_path, batch_limit=1),
    )
    feed.send_ticks(("A", 0, 1), ("A", 40, 1))
    with pytest.raises(OSError, match="the sink is down"):
        job.run()
    feed.send_ticks(("A", 80, 1))
    job.run()
    assert (
        values(output.read(spark), "message_id")
        == values(lower_topic.read(spark), "message_id")
        == [(0,), (1,)]
    )


@pytest.mark.parametrize("drain", [True, False])
def test_future_dated_tick_does_not_suppress_wait_output(
    spark, tmp_path, feed, output, quarantine, drain
):
    stop_event = threading.Event()
    job = waits.publish_waits(
        spark,
        feed.topic,
        output,
        StopOnWriteSink(stop_event),
        quarantine,
        make_drain_options(tmp_path, drain=drain),
    )
    for quotes in (
        [("A", 0, 1), ("A", 86400, 1)],
        [("B", 10, 1), ("B", 12, 2), ("B", 41, 1)],
    ):
        feed.send_ticks(*quotes)
        job.run(None if drain else stop_event)
        stop_event.clear()
    higher_waits = [
        message["higher_window"]
        for message in published(spark, output)
        if message["symbol"] == "B"
    ]
    assert higher_waits == ([2, 20, 20] if drain else [2])
    assert quarantine.read(spark).isEmpty()


def test_zscores_wait_for_both_topics(
    spark, tmp_path, feed, output, quarantine, capsys
):
    stats_feed = TopicFeeder(tmp_path / "stats")
    job = scores.publish_zscores(
        spark,
        feed.topic,
        stats_feed.topic,
        output,
        quarantine,
        make_drain_options(tmp_path),
        show=True,
    )
    stats_payload = make_stats_payload("A", 30, ("30s", 2, 0.5), ("odd", 2, 0))
    feed.send(
        make_tick_payload("A", 30.1, 3),
        make_tick_payload("A", 30.9, 5),
        make_tick_payload("A", 99, 1),
        None,
    )
    stats_feed.send(stats_payload, MALFORMED_PAYLOAD, make_stats_payload("B", 39))
    job.run()
    assert published(spark, output) == []

    stats_feed.send(stats_payload, make_stats_payload("B", 40))
    job.run()
    entries = [{"window": "30s", "zscore_price": 4}, {"window": "odd"}]
    assert published(spark, output) == [
        {
            "timestamp": "2026-03-17T00:00:30.000Z",
            "symbol": "A",
            "z_scores": entries * 2,
        }
    ]
    assert values(quarantine.read(spark), "kind", "reason") == [
        ("stats", "malformed"),
        ("tick", "empty"),
    ]
    assert "[{30s, 2.0, 0.5}, {odd, 2.0, 0.0}]" in capsys.readouterr().out


def test_waits_are_published_exactly_once_after_sink_failure(
    spark, tmp_path, feed, output, quarantine, capsys
):
    lower_topic = TopicFolder(str(tmp_path / "lower"))
    job = waits.publish_waits(
        spark,
        feed.topic,
        output,
        FailOnceSink(lower_topic),
        quarantine,
        make_drain_options(tmp_path),
        show=True,
    )
    feed.send_ticks(("A", 0.000001, 5), ("A", 2, 6), ("B", 32, 1))
    with pytest.raises(StreamingQueryException, match="the sink is down"):
        job.run()
    feed.send_ticks(("A", 0, 0))
    job.run()

    on_time_tick = {"timestamp": "2026-03-17T00:00:00.000001+00:00", "symbol": "A"}
    late_tick = {"timestamp": "2026-03-17T00:00:00+00:00", "symbol": "A"}
    assert published(spark, output) == [
        late_tick | {"higher_window": 2},
        on_time_tick | {"higher_window": 2},
    ]
    assert published(spark, lower_topic) == [
        late_tick | {"lower_window": 20},
        on_time_tick | {"lower_window": 20},
    ]
    assert values(quarantine.read(spark), "message_id", "reason") == [(3, "late")]
    assert '"lower_window":20.0' in capsys.readouterr().out


def test_early_waits_are_corrected_by_arbitrarily_late_ticks(
    spark, tmp_path, feed, output, quarantine
):
    table = waits.waits_table(str(tmp_path / "waits"))
    job = waits.publish_early_waits(
        spark, feed.topic, output, table, quarantine, make_drain_options(tmp_path)
    )
    feed.send_ticks(("A", 19, 5), ("A", 39, 6), ("A", 59, 7), ("A", 9000, 1))
    job.run()
    feed.send_ticks(("A", 19.5, 4))
    job.run()
    assert values(table.read(spark), "tick_id", "higher_window", "lower_window") == [
        (0, 20, 0.5),
        (1, 20, 20),
        (2, 20, 20),
        (3, 20, 20),
        (4, 19.5, 20),
    ]
    assert values(output.read(spark), "message_id") == [
        (0,),
        (0,),
        (1,),
        (2,),
        (3,),
        (4,),
    ]


def test_live_stats_include_arbitrarily_late_ticks(spark, tmp_path, feed):
    table = stats.live_stats_table(str(tmp_path / "stats"))
    feed.send_ticks(("A", 1, 2), ("A", 9000, 1))
    feed.send_ticks(("A", 2, 4), ("A", 3, 6))
    stats.keep_live_stats(
        spark,
        feed.topic,
        table,
        make_drain_options(tmp_path, batch_limit=1),
        WindowSet.of("1m"),
    ).run()
    assert values(
        with_is_closed(table.read(spark)),
        "window_end",
        "avg_price",
        "std_price",
        "is_closed",
    ) == [
        (timestamp_at(60), 4, 2, True),
        (timestamp_at(9060), 1, None, False),
    ]


def test_ticks_late_by_broker_time_go_to_side_output(spark, tmp_path, feed):
    on_time_sink = Folder(str(tmp_path / "stats"), schemas.WINDOW_STATS)
    late_sink = Folder(str(tmp_path / "late"), schemas.LATE_TICK)
    for price, arrival in ((1, 39.999), (3, 40), (99, 70)):
        feed.send_ticks(("A", 5, price), arrival=arrival)
    stats.write_on_time_stats(
        spark,
        feed.topic,
        on_time_sink,
        late_sink,
        make_drain_options(tmp_path),
        WINDOW_SET,
    ).run()
    assert values(on_time_sink.read(spark), "window_label", "avg_price") == [
        ("1m", 2),
        ("30s", 1),
    ]
    assert values(late_sink.read(spark), "price", "missed_windows") == [
        (3, ["30s"]),
        (99, ["30s", "1m"]),
    ]


def test_tick_read_after_window_closes_goes_to_side_output(spark, tmp_path, feed):
    late_sink = Folder(str(tmp_path / "late"), schemas.LATE_TICK)
    job = stats.write_on_time_stats(
        spark,
        feed.topic,
        Console(),
        late_sink,
        make_drain_options(tmp_path),
        WINDOW_SET,
    )
    feed.send_ticks(("A", 5, 1), arrival=5)
    feed.send_ticks(("A", 45, 2), arrival=45)
    job.run()
    feed.send_ticks(("A", 6, 3), arrival=6)
    job.run()
    assert values(late_sink.read(spark), "price", "missed_windows") == [(3, ["30s"])]


def test_deduplication_emits_unseen_ticks_regardless_of_age(spark, tmp_path, feed):
    deduplicated_sink = Folder(str(tmp_path / "distinct"), schemas.QUOTE)
    job = ingest.deduplicate_ticks(
        spark, feed.topic, deduplicated_sink, make_drain_options(tmp_path)
    )
    feed.send_ticks(("A", 0, 1), ("A", 10**7, 0.0))
    job.run()
    feed.send_ticks(("A", 0, 1), ("A", 1, 2), ("A", 10**7, -0.0), ("A", 10**7, 3))
    job.run()
    actual = values(deduplicated_sink.read(spark), "event_time", "price")
    assert actual == [
        (timestamp_at(0), 1),
        (timestamp_at(1), 2),
        (timestamp_at(10**7), 0),
        (timestamp_at(10**7), 3),
    ]


def test_delay_metrics_include_messages_delayed_by_weeks(spark, tmp_path, feed):
    table = monitoring.delay_table(str(tmp_path / "delays"))
    for arrival in (1, 16 * 86400, 12):
        feed.send_ticks(("A", 0, 1), arrival=arrival)
        monitoring.track_delays(
            spark, feed.topic, table, make_drain_options(tmp_path)
        ).run()
    assert values(table.read(spark), "window_end", "tick_count", "over_allowance") == [
        (timestamp_at(900), 2, 1),
        (timestamp_at(16 * 86400 + 900), 1, 1),
    ]


def test_sessions_and_alerts_close_with_microsecond_precision(
    spark, tmp_path, feed, output
):
    sessions_sink = Folder(str(tmp_path / "sessions"), schemas.FEED_SESSION)
    feed.send_ticks(("A", 0.0002, 1), ("B", 0.000201, 1), ("C", 40.0002, 1))
    feed.send(
        make_zscore_payload("A", 30.0002, ("30s", 3)),
        make_zscore_payload("B", 30.000201, ("30s", 3)),
    )
    monitoring.write_feed_sessions(
        spark, feed.topic, sessions_sink, make_drain_options(tmp_path / "first")
    ).run()
    scores.publish_alerts(
        spark, feed.topic, output, make_drain_options(tmp_path / "second")
    ).run()
    assert values(sessions_sink.read(spark), "symbol") == [("A",)]
    assert [alert["symbol"] for alert in published(spark, output)] == ["A"]


def test_moving_stats_and_zscores_support_watermarked_streams(spark, tmp_path, feed):
    feed.send_ticks(("A", 1, 1), ("A", 2, 2), ("A", 3, 3), ("A", 30.5, 5), ("B", 40, 1))
    options = make_drain_options(tmp_path)
    ticks_df = apply_watermark(ingest.read_tick_stream(spark, feed.topic, options))
    stats_sink = Folder(str(tmp_path / "means"), schemas.WINDOW_STATS)
    zscore_sink = scores.zscore_folder(str(tmp_path / "scored"))
    writers = {
        "means": stats_sink.stream_writer(moving_stats(ticks_df)),
        "scored": zscore_sink.stream_writer(zscores(ticks_df)),
    }
    StreamingJob.of(spark, options, **writers).run()
    assert values(stats_sink.read(spark), "window_end", "avg_price", "std_price") == [
        (timestamp_at(30), 2, 1)
    ]
    assert values(zscore_sink.read(spark), "window_label", "zscore_price") == [
        ("30s", 3)
    ]


def test_out_of_order_tick_merges_two_sessions(spark, tmp_path, feed):
    sessions_sink = Folder(str(tmp_path / "sessions"), schemas.FEED_SESSION)
    job = monitoring.write_feed_sessions(
        spark, feed.topic, sessions_sink, make_drain_options(tmp_path)
    )
    feed.send_ticks(("A", 0, 1), ("A", 35, 2))
    job.run()
    feed.send_ticks(("A", 30, 3), ("A", 65.000001, 9), ("B", 75, 1))
    job.run()
    assert values(
        sessions_sink.read(spark), "first_tick_at", "last_tick_at", "avg_price"
    ) == [(timestamp_at(0), timestamp_at(35), 2)]


def test_suppressed_breach_extends_alert_cooldown(spark, tmp_path, feed, output):
    job = scores.publish_alerts(spark, feed.topic, output, make_drain_options(tmp_path))
    feed.send(
        make_zscore_payload("A", 0, ("30s", 3), ("1m", -4), ("1M", 9)),
        make_zscore_payload("B", 10, ("30s", 2.9)),
    )
    job.run()
    feed.send(
        *(
            make_zscore_payload("A", seconds, ("30s", 5))
            for seconds in (300, 600, 901, 901, 911)
        )
    )
    job.run()
    assert [tuple(alert.values()) for alert in published(spark, output)] == [
        ("A", 1, 5, timestamp_at(901).isoformat()),
        ("A", 2, 4, timestamp_at(0).isoformat()),
    ]


def test_job_starts_at_latest_offsets_then_resumes_from_checkpoint(
    spark, tmp_path, feed, capsys
):
    document_store = DocumentFolder(str(tmp_path / "store"))
    for symbol in ("PAST", "NEW" * 20):
        file = feed.send(
            make_zscore_payload(symbol, 0, ("30s", 1), ("1h", 2), ("5s", 3))
        )
        if symbol != "PAST":
            # A file moved into the source directory retains its old modification time.
            os.utime(file, (10**9, 10**9))
        store.load_zscores(
            spark,
            feed.topic,
            document_store,
            make_drain_options(tmp_path, first_offsets="latest"),
            show=True,
        ).run()
    assert values(document_store.read(spark), "symbol", "zscore_price") == [
        ("NEW" * 20, 1),
        ("NEW" * 20, 2),
    ]
    partition_dirs = {path.name for path in (tmp_path / "store").glob("collection=*")}
    assert partition_dirs == {
        "collection=price-zscore-30s",
        "collection=price-zscore-1h",
    }
    assert "NEW" * 20 in capsys.readouterr().out


def test_upsert_does_not_overwrite_newer_record_with_stale_message(
    spark, tmp_path, feed, quarantine
):
    keyed_store = store.keyed_store(str(tmp_path / "store"))
    job = store.upsert_zscores(
        spark, feed.topic, keyed_store, quarantine, make_drain_options(tmp_path)
    )
    feed.send(make_zscore_payload("A", 0, ("30s", 1), ("30s", 2)), arrival=9)
    job.run()
    feed.send(
        make_zscore_payload("A", 0, ("30s", 3)),
        make_zscore_payload(None, 0, ("30s", 4)),
        MALFORMED_PAYLOAD,
        arrival=1,
    )
    job.run()
    assert values(keyed_store.read(spark), "symbol", "zscore_price") == [("A", 2)]
    assert values(quarantine.read(spark), "reason") == [("malformed",), ("no_symbol",)]


def test_backfill_and_incremental_merge_are_idempotent(spark, tmp_path):
    table = stats.stats_table(str(tmp_path / "stats"))
    for _ in range(2):
        stats.backfill_stats(
            make_tick_df(spark, [("A", 1, 1), ("B", 1, 1)]), table, WINDOW_SET
        )
    for _ in range(2):
        stats.merge_new_ticks(
            make_tick_df(spark, [("A", 31, 3)]), table, "monday", WINDOW_SET
        )
    assert values(
        table.read(spark).filter("symbol = 'A'"), "action", "tick_count", "avg_price"
    ) == [
        ("inserted", 1, 3),
        ("kept", 1, 1),
        ("updated", 2, 2),
    ]


def test_store_backfill_and_compaction_are_idempotent(spark, tmp_path):
    rows = [
        (i, "2026-03-17T00:01:00.000Z", "A", "30s", None, timestamp_at(i))
        for i in range(2)
    ]
    document_store = DocumentFolder(str(tmp_path / "store"))
    store.compact_store(
        spark.createDataFrame(make_table(rows, DOCUMENT_SCHEMA)), document_store
    )
    ticks_df = make_tick_df(spark, [("A", 40, 1), ("A", 50, 2), ("A", 60, 3)])
    assert values(store.backfill_store(ticks_df, document_store), "window_label") == [
        ("1m",)
    ]
    assert store.backfill_store(ticks_df, document_store).isEmpty()
    assert values(compact(document_store.read(spark)), "window_label", "copies") == [
        ("1m", 1),
        ("30s", 1),
    ]
