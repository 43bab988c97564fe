"""Registry of CLI jobs and the openers that resolve their source and sink addresses."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tickloom import schemas
from tickloom.jobs import (
    end_to_end,
    ingest,
    monitoring,
    scores,
    stats,
    store,
    upkeep,
    waits,
)
from tickloom.operators.ticks import usable_ticks
from tickloom.sources import Folder
from tickloom.sources.addresses import store_at, topic_at

Opener = Callable[[str], object]


@dataclass(frozen=True)
class BatchInput:
    """A batch job input that is read as a DataFrame and optionally transformed by ``select``."""

    opener: Opener
    select: Callable[[DataFrame], DataFrame] | None = None

    def __call__(self, address: str) -> object:
        return self.opener(address)

    def read(self, spark: SparkSession, source: Folder) -> DataFrame:
        return (
            source.read(spark)
            if self.select is None
            else self.select(source.read(spark))
        )


class Command:
    """A job function with an opener for each required parameter."""

    def __init__(self, job: Callable, **openers: Opener):
        self.job = job
        self.openers = openers


def get_address_kind(opener: Opener) -> str:
    """Return the kind of address the opener accepts, for use as a metavar in CLI help."""
    metavars = {
        topic_at: "TOPIC",
        store_at: "STORE",
        _parse_batch_name: "NAME",
        _parse_timestamp: "TIME",
    }
    return metavars.get(
        opener.opener if isinstance(opener, BatchInput) else opener, "FOLDER"
    )


def _parse_batch_name(text: str) -> str:
    """Validate a batch name, which serves as the idempotency key for the write."""
    if not text:
        raise ValueError("a batch needs a name")
    return text


def _parse_timestamp(text: str) -> datetime:
    """Parse an ISO-8601 timestamp, assuming UTC if it has no offset."""
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)


def _make_folder_opener(schema: str) -> Opener:
    return partial(Folder, schema=schema)


_responses = _make_folder_opener(schemas.POLL_RESPONSE)
_archived_ticks = BatchInput(_make_folder_opener(schemas.TICK), usable_ticks)
_documents = BatchInput(store_at)
_quarantine = ingest.message_quarantine

COMMANDS = {
    "run-all": Command(
        end_to_end.polls_to_store,
        responses=_responses,
        ticks=topic_at,
        stats=topic_at,
        scores=topic_at,
        higher=topic_at,
        lower=topic_at,
        store=store_at,
        quarantine=str,
    ),
    "extract": Command(
        ingest.extract_ticks,
        responses=_responses,
        ticks=topic_at,
        quarantine=ingest.response_quarantine,
    ),
    "stats": Command(
        stats.publish_stats, ticks=topic_at, stats=topic_at, quarantine=_quarantine
    ),
    "zscores": Command(
        scores.publish_zscores,
        ticks=topic_at,
        stats=topic_at,
        scores=topic_at,
        quarantine=_quarantine,
    ),
    "load": Command(store.load_zscores, scores=topic_at, store=store_at),
    "waits": Command(
        waits.publish_waits,
        ticks=topic_at,
        higher=topic_at,
        lower=topic_at,
        quarantine=_quarantine,
    ),
    "early-waits": Command(
        waits.publish_early_waits,
        ticks=topic_at,
        updates=topic_at,
        table=waits.waits_table,
        quarantine=_quarantine,
    ),
    "live-waits": Command(
        waits.publish_live_waits,
        ticks=topic_at,
        higher=topic_at,
        lower=topic_at,
        quarantine=_quarantine,
    ),
    "archive": Command(
        ingest.archive_ticks,
        ticks=topic_at,
        archive=ingest.tick_archive,
        quarantine=_quarantine,
    ),
    "deduplicate": Command(
        ingest.deduplicate_ticks,
        ticks=topic_at,
        distinct=_make_folder_opener(schemas.QUOTE),
    ),
    "live-stats": Command(
        stats.keep_live_stats, ticks=topic_at, table=stats.live_stats_table
    ),
    "on-time-stats": Command(
        stats.write_on_time_stats,
        ticks=topic_at,
        stats=_make_folder_opener(schemas.WINDOW_STATS),
        late=_make_folder_opener(schemas.LATE_TICK),
    ),
    "strict-stats": Command(
        stats.drop_late_ticks, ticks=topic_at, table=stats.strict_stats_table
    ),
    "tick-zscores": Command(
        scores.write_tick_zscores, ticks=topic_at, scores=scores.zscore_folder
    ),
    "priced-stats": Command(
        scores.watch_priced_stats,
        ticks=topic_at,
        stats=topic_at,
        matches=_make_folder_opener(schemas.PRICED_STATS),
    ),
    "unscored-stats": Command(
        scores.report_unscored_stats,
        ticks=topic_at,
        stats=topic_at,
        unscored=_make_folder_opener(schemas.UNSCORED_STATS),
    ),
    "alerts": Command(scores.publish_alerts, scores=topic_at, alerts=topic_at),
    "upsert": Command(
        store.upsert_zscores,
        scores=topic_at,
        store=store.keyed_store,
        quarantine=_quarantine,
    ),
    "latest-prices": Command(
        monitoring.keep_latest_prices,
        ticks=topic_at,
        table=monitoring.latest_price_table,
    ),
    "feed-sessions": Command(
        monitoring.write_feed_sessions,
        ticks=topic_at,
        sessions=_make_folder_opener(schemas.FEED_SESSION),
    ),
    "delays": Command(
        monitoring.track_delays, ticks=topic_at, table=monitoring.delay_table
    ),
    "republish": Command(
        ingest.republish_ticks,
        archived=_archived_ticks,
        ticks=topic_at,
        batch=_parse_batch_name,
    ),
    "repair": Command(
        upkeep.repair_ticks,
        quarantined=BatchInput(_quarantine),
        ticks=topic_at,
        ledger=upkeep.repair_ledger,
    ),
    "fill-archive": Command(
        upkeep.fill_archive,
        rows=BatchInput(_make_folder_opener(schemas.TICK)),
        archive=upkeep.tiered_archive,
        batch=_parse_batch_name,
    ),
    "expire": Command(
        upkeep.expire_ticks, archive=upkeep.tiered_archive, cutoff=_parse_timestamp
    ),
    "consolidate": Command(
        upkeep.consolidate_feeds,
        responses=BatchInput(_responses),
        messages=BatchInput(topic_at),
        archived=_archived_ticks,
        table=upkeep.reference_table,
    ),
    "backfill-stats": Command(
        stats.backfill_stats, ticks=_archived_ticks, table=stats.stats_table
    ),
    "merge-stats": Command(
        stats.merge_new_ticks,
        ticks=_archived_ticks,
        table=stats.stats_table,
        increment=_parse_batch_name,
    ),
    "backfill-store": Command(
        store.backfill_store, ticks=_archived_ticks, store=store_at
    ),
    "compact-store": Command(
        store.compact_store, existing=_documents, compacted=store_at
    ),
    "repack-store": Command(
        store.repack_store,
        existing=_documents,
        scores=topic_at,
        batch=_parse_batch_name,
    ),
    "start-keyed-store": Command(
        store.start_keyed_store,
        existing=_documents,
        store=store.keyed_store,
        quarantine=_quarantine,
    ),
}
