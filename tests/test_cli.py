from __future__ import annotations

import inspect

import pytest

from tests.builders import published, make_tick_payload, values
from tickloom.cli import build_parser, main
from tickloom.commands import COMMANDS
from tickloom.jobs.ingest import message_quarantine
from tickloom.queries import catalogue
from tickloom.sources import DocumentFolder, JsonLinesTopic

BACKLOG_ARGS = "--first-offsets earliest --drain"


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a CLI command, expanding ``@`` to the test's temporary directory."""
    return lambda command_line: main(command_line.replace("@", f"{tmp_path}/").split())


@pytest.mark.parametrize("name", COMMANDS)
def test_every_job_accepts_source_sink_and_checkpoint_flags(name):
    command = COMMANDS[name]
    is_streaming = "options" in inspect.signature(command.job).parameters
    required_flags = (
        [*command.openers, "checkpoint"] if is_streaming else command.openers
    )
    args = build_parser().parse_args(
        [name, *(f"--{flag}=somewhere" for flag in required_flags)]
    )
    assert not is_streaming or args.first_offsets == "latest"


def test_list_command_prints_all_queries(run, capsys):
    run("list")
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        catalogue()
    )


def test_query_command_writes_output(spark, run, tmp_path, data_root):
    run(f"query poller_health {data_root}/sf0.001 --output @health")
    assert not spark.read.parquet(str(tmp_path / "health")).isEmpty()


def test_jobs_chain_through_topics_end_to_end(spark, run, tmp_path):
    quotes = [
        ("A", 1, 1),
        ("A", 2, 2),
        ("A", 3, 3),
        ("A", 5, 4),
        ("A", 16, 1),
        ("A", 99, 1),
    ]
    (tmp_path / "ticks").mkdir()
    (tmp_path / "ticks" / "dump.txt").write_text(
        "\n".join([*(make_tick_payload(*quote) for quote in quotes), "{}"])
    )
    tick_args = f"--ticks lines:@ticks {BACKLOG_ARGS}"
    run(
        f"stats {tick_args} --stats @stats --quarantine @bad --ladder 5s --checkpoint @1"
    )
    run(
        f"zscores {tick_args} --stats @stats --scores lines:@scores --quarantine @bad --checkpoint @2"
    )
    run(
        f"load {BACKLOG_ARGS} --scores lines:@scores --store @store --ladder 5s --checkpoint @3"
    )
    run("repack-store --existing @store --scores lines:@again --batch only --ladder 5s")

    stored_df = DocumentFolder(str(tmp_path / "store")).read(spark)
    assert values(stored_df, "score_time", "window_label", "zscore_price") == [
        ("2026-03-17T00:00:05.000Z", "5s", 2)
    ]
    original, republished = (
        published(spark, JsonLinesTopic(str(tmp_path / name)))
        for name in ("scores", "again")
    )
    assert original == republished
    assert (
        values(message_quarantine(str(tmp_path / "bad")).read(spark), "reason")
        == [("no_symbol",)] * 2
    )


def test_batch_job_reads_archive_written_by_streaming_job(spark, run, tmp_path, feed):
    feed.send_ticks(("A", 1, 1.5), ("A", 7200, 2.5))
    run(
        f"archive {BACKLOG_ARGS} --ticks {feed.topic.path} --archive @archive --quarantine @bad --checkpoint @1"
    )
    run("republish --archived @archive --ticks lines:@again --batch only")
    assert [
        tick["price"]
        for tick in published(spark, JsonLinesTopic(str(tmp_path / "again")))
    ] == [1.5, 2.5]
    assert (tmp_path / "archive" / "event_date=2026-03-17" / "event_hour=2").is_dir()
