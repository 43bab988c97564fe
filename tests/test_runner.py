from __future__ import annotations

import threading
import time

import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import make_drain_options
from tickloom.sources import Console, TopicFolder
from tickloom.sources.base import write_batches
from tickloom.streaming.runner import STATE_STORE_SETTINGS, StreamingJob


def test_query_failure_stops_all_queries(spark, tmp_path, feed):
    def fail_batch(*_):
        raise OSError("the sink is down")

    feed.send("{}")
    options = make_drain_options(tmp_path, drain=False)
    stream_df = feed.topic.read_stream(spark, options)
    with pytest.raises(StreamingQueryException, match="the sink is down"):
        StreamingJob.of(
            spark,
            options,
            healthy=Console().stream_writer(stream_df),
            failing=write_batches(stream_df, fail_batch),
        ).run()
    assert spark.streams.active == []


def test_graceful_stop_commits_in_flight_micro_batch(spark, tmp_path, feed):
    stop_event = threading.Event()

    def process_slow_batch(batch_df, _):
        stop_event.set()
        time.sleep(1)
        batch_df.count()

    feed.send("{}")
    options = make_drain_options(tmp_path, drain=False)
    StreamingJob.of(
        spark,
        options,
        slow=write_batches(feed.topic.read_stream(spark, options), process_slow_batch),
    ).run(stop_event)
    assert (tmp_path / "checkpoint" / "slow" / "commits" / "0").exists()
    assert spark.streams.active == []


def test_live_stages_run_concurrently_until_stopped_when_reader_starts_first(
    spark, tmp_path, feed
):
    options = make_drain_options(tmp_path, drain=False)
    intermediate_topic = TopicFolder(str(tmp_path / "between"))
    stop_event, row_counts = threading.Event(), []

    def count_rows_and_stop(batch_df, _):
        row_counts.append(batch_df.count())
        stop_event.set()

    feed.send("{}", "{}")
    messages_df = feed.topic.read_stream(spark, options).selectExpr(
        "message_id", "payload AS value"
    )
    reader_job = StreamingJob.of(
        spark,
        options,
        reader=write_batches(
            intermediate_topic.read_stream(spark, options), count_rows_and_stop
        ),
    )
    timeout_timer = threading.Timer(60, stop_event.set)
    timeout_timer.start()
    reader_job.then(
        StreamingJob.of(
            spark, options, writer=intermediate_topic.stream_writer(messages_df)
        )
    ).run(stop_event)
    timeout_timer.cancel()

    assert row_counts == [2]
    assert spark.streams.active == []
    assert all(spark.conf.get(name, None) is None for name in STATE_STORE_SETTINGS)
