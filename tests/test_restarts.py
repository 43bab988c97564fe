"""Verify that job results match a single full run regardless of restarts or micro-batch boundaries."""

from __future__ import annotations
from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tests.builders import timestamp_at
from tests.compare import assert_same_rows, run_sql
from tickloom.queries import catalogue, duckdb_sql, inputs

# Falls inside open windows of every duration and within the lookahead horizon of many ticks.
SPLIT_TIME = timestamp_at(47.3)

_EVENT_TIME = (
    "coalesce(try((decode(payload)::JSON ->> 'timestamp')::TIMESTAMPTZ), appended_at)"
)

# For jobs that wait for out-of-order data, split the input by event time so that no row is late.
EVENT_TIME_QUERIES = [
    "moving_stats_job",
    "zscore_job",
    "price_stats_join",
    "stream_unscored_stats",
    "stream_tick_zscores",
    "stream_live_stats",
    "stream_feed_sessions",
    "stream_zscore_alerts",
    "next_change_job",
    "stream_next_change_early",
]
ARRIVAL_TIME_QUERIES = [
    "extract_ticks_job",
    "polls_to_store_job",
    "tick_archive_job",
    "load_zscores_job",
    "zscore_store_upsert_job",
    "stream_tick_dedup",
    "stream_latest_price",
    "stream_on_time_stats",
    "stream_late_tick_drop",
]


def write_input_half(
    source_dir: Path, target_dir: Path, message_time_expr: str, is_early: bool
) -> None:
    """Split each streaming input at ``SPLIT_TIME`` and write the selected half under ``target_dir``."""
    time_exprs = dict.fromkeys(
        ["tick_messages", "stats_messages", "zscore_messages"], message_time_expr
    )
    for name, time_expr in (time_exprs | {"poll_responses": "received_at"}).items():
        table = run_sql(
            f"SELECT *, {time_expr} < '{SPLIT_TIME}' AS is_early FROM {name}",
            source_dir,
        )
        table_dir = target_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        split_table = table.filter(pc.field("is_early") == is_early).drop_columns(
            "is_early"
        )
        pq.write_table(split_table, table_dir / f"early-{is_early}.parquet")


def delete_last_commits(output_dir: Path) -> None:
    """Delete each query's latest commit to simulate a crash between writing and committing a micro-batch."""
    commit_dirs = list(output_dir.rglob("commits"))
    assert commit_dirs
    for commit_dir in commit_dirs:
        last_batch_id = max(
            int(file.name) for file in commit_dir.iterdir() if file.name.isdigit()
        )
        for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
            (commit_dir / name).unlink(missing_ok=True)


@pytest.mark.parametrize("lagging", ["tick_messages", "stats_messages"])
@pytest.mark.parametrize(
    "name", ["zscore_job", "price_stats_join", "stream_unscored_stats"]
)
def test_emits_pending_rows_when_lagging_topic_catches_up_after_restart(
    spark, data_root, tmp_path, monkeypatch, name, lagging
):
    full_dir = data_root / "sf0.001"
    split_dir = tmp_path / "halves"
    input_dir = tmp_path / "tables"
    query = catalogue()[name]
    monkeypatch.setattr(inputs, "fresh_path", lambda *_: str(tmp_path / "output"))
    input_dir.mkdir()
    for table in ("tick_messages", "stats_messages"):
        (input_dir / f"{table}.parquet").symlink_to(
            (split_dir if table == lagging else full_dir) / f"{table}.parquet"
        )
    for is_early in (True, False):
        write_input_half(full_dir, split_dir, _EVENT_TIME, is_early)
        result_df = query(spark, str(input_dir))
    assert_same_rows(result_df.toArrow(), run_sql(duckdb_sql(query), full_dir))
