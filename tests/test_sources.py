from __future__ import annotations

from pathlib import Path

import pytest

from tests.builders import (
    DOCUMENT_SCHEMA,
    timestamp_at,
    make_drain_options,
    make_table,
    values,
)
from tickloom.sources import (
    DocumentFolder,
    Folder,
    JsonLinesTopic,
    KafkaTopic,
    MongoCollections,
    TopicFolder,
    VersionedTable,
    last_write_wins,
)
from tickloom.sources.addresses import store_at, topic_at
from tickloom.sources.files import Location
from tickloom.streaming.carry import BatchStateStore

SCHEMA = "id bigint, part bigint"


def make_range_df(spark, start, end):
    return spark.range(start, end).selectExpr("id", "id % 2 AS part")


@pytest.mark.parametrize("partition_by", [(), ("part",)])
def test_folder_batch_writes_are_idempotent(spark, tmp_path, partition_by):
    folder = Folder(str(tmp_path / "rows"), SCHEMA, partition_by)
    assert folder.read(spark).isEmpty()
    for batch_name, start in (
        ("first", 0),
        ("odd name/..", 2),
        ("first", 0),
        ("odd name/..", 2),
    ):
        folder.write(make_range_df(spark, start, start + 2), batch_name)
    assert values(folder.read(spark), "id", "part") == [(0, 0), (1, 1), (2, 0), (3, 1)]


def test_empty_batch_writes_no_files(spark, tmp_path):
    folder = Folder(str(tmp_path), SCHEMA)
    folder.write(make_range_df(spark, 0, 0), "nothing")
    assert not [path for path in tmp_path.rglob("*") if path.is_file()]
    assert folder.read(spark).isEmpty()


def test_replay_completes_interrupted_batch(spark, tmp_path, monkeypatch):
    folder = Folder(str(tmp_path), SCHEMA, ("part",))
    original_move_to = Location.move_to

    def fail_after_moving(source: Location, target: Location) -> None:
        original_move_to(source, target)
        raise OSError("interrupted")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Location, "move_to", fail_after_moving)
        folder.write(make_range_df(spark, 0, 4), "only")
    assert values(folder.read(spark), "id") == [(0,), (2,)]
    folder.write(make_range_df(spark, 0, 4), "only")
    assert values(folder.read(spark), "id") == [(0,), (1,), (2,), (3,)]


def test_folder_stream_rejects_explicit_offsets(spark, tmp_path):
    with pytest.raises(ValueError, match="earliest or latest"):
        Folder(str(tmp_path), SCHEMA).read_stream(
            spark, make_drain_options(tmp_path, first_offsets='{"0": 5}')
        )


@pytest.mark.parametrize("kind", [TopicFolder, JsonLinesTopic])
def test_file_backed_topic_round_trips_payloads(spark, tmp_path, kind):
    topic = kind(str(tmp_path))
    topic.write(spark.range(2).selectExpr("id AS message_id", "'{}' AS value"), "only")
    (first_id, payload), (second_id, _) = values(
        topic.read(spark), "message_id", "payload"
    )
    assert first_id != second_id and payload == b"{}"
    assert values(topic.read(spark), "message_id") == [(first_id,), (second_id,)]


def test_invalid_labels_are_preserved_but_not_used_in_partition_paths(spark, tmp_path):
    labels = ["30s", "5s", "", "30S", "../..", "y" * 400]
    rows = [
        (i, None, None, label, None, timestamp_at(0)) for i, label in enumerate(labels)
    ]
    store = DocumentFolder(str(tmp_path), prefix="z-")
    store.write(spark.createDataFrame(make_table(rows, DOCUMENT_SCHEMA)), "only")
    assert values(store.read(spark), "document_id", "window_label") == list(
        enumerate(labels)
    )
    assert {path.name for path in tmp_path.glob("*=*")} == {
        f"collection=z-{name}" for name in ("30s", "5s", "other")
    }


def test_tiered_compaction_preserves_table_contents(spark, tmp_path):
    table = VersionedTable(
        str(tmp_path), "id bigint, batch int", last_write_wins("id"), fold_every=2
    )
    for batch_id in [*range(7), 2]:
        table.write(
            spark.range(batch_id, batch_id + 2).selectExpr(
                "id", f"{batch_id} AS batch"
            ),
            f"batch-{batch_id}",
        )
    assert values(table.read(spark), "id", "batch") == [
        (key, min(key, 6)) for key in range(8)
    ]

    active_versions = set(tmp_path.glob("version=*")) - set(
        map(Path, table.superseded(spark))
    )
    assert sorted(
        spark.read.parquet(str(path)).count() for path in active_versions
    ) == [2, 3, 5]

    table.replace(spark.range(1).selectExpr("id", "9 AS batch"), "fresh")
    assert values(table.read(spark), "id", "batch") == [(0, 9)]


def test_upsert_cost_does_not_grow_with_version_count(spark, tmp_path, monkeypatch):
    table = VersionedTable(str(tmp_path), SCHEMA, last_write_wins("id"), fold_every=4)
    location_calls = []
    call_counts = []
    table.write(make_range_df(spark, 0, 1), "first")
    original_init = Location.__init__
    monkeypatch.setattr(
        Location, "__init__", lambda *args: location_calls.append(original_init(*args))
    )
    monkeypatch.delattr(Location, "names")
    for batch_id in range(13):
        location_calls.clear()
        table.write(make_range_df(spark, batch_id, batch_id + 1), f"batch-{batch_id}")
        call_counts.append(len(location_calls))
    assert call_counts[12] == call_counts[0] and table.read(spark).count() == 13


@pytest.mark.parametrize("hint", [0, None])
def test_table_tolerates_stale_or_missing_version_hint(spark, tmp_path, hint):
    table = VersionedTable(str(tmp_path), "id bigint, batch int", last_write_wins("id"))
    for batch_id in (0, 1, 0, 2, 1):
        table.write(
            spark.range(1).selectExpr("id", f"{batch_id} AS batch"), f"batch-{batch_id}"
        )
        Location(spark, str(tmp_path / "_newest")).write_note(hint)
    assert values(table.read(spark), "batch") == [(2,)]


def test_state_store_preserves_state_on_replay_and_deletes_only_own_snapshots(
    spark, tmp_path
):
    BatchStateStore(str(tmp_path), SCHEMA).leave(make_range_df(spark, 0, 1), 0)
    restarted_store = BatchStateStore(str(tmp_path), SCHEMA)
    for batch_id in range(4):
        restarted_store.leave(
            make_range_df(spark, batch_id + 10, batch_id + 11), batch_id
        )
    assert values(restarted_store.before(spark, 1), "id") == [(0,)]
    assert sorted(path.name for path in tmp_path.glob("after-*")) == [
        "after-0",
        "after-2",
        "after-3",
    ]


def test_parses_topic_and_store_addresses():
    # The hostnames are placeholders.
    assert topic_at("kafka://a:1,b:2/ticks?minPartitions=9") == KafkaTopic(
        "a:1,b:2", "ticks", {"minPartitions": "9"}
    )
    assert topic_at("lines:/dump") == JsonLinesTopic("/dump")
    assert topic_at("hdfs://a/ticks") == TopicFolder("hdfs://a/ticks")
    assert store_at("mongodb://a:1/prices#z-") == MongoCollections(
        "mongodb://a:1/prices", "prices", prefix="z-"
    )
    assert store_at("/store") == DocumentFolder("/store")
    for opener, address in ((topic_at, "kafka://a:1"), (store_at, "mongodb://a:1/")):
        with pytest.raises(ValueError):
            opener(address)
