"""End-to-end pipeline from poll responses to stored z-scores and published wait times."""

from __future__ import annotations

from pyspark.sql import SparkSession

from tickloom.defaults import HORIZON_SECONDS, LATENESS_SECONDS
from tickloom.jobs.ingest import extract_ticks, message_quarantine, response_quarantine
from tickloom.jobs.scores import publish_stats_and_zscores
from tickloom.jobs.store import load_zscores
from tickloom.jobs.waits import publish_waits
from tickloom.ladder import STANDARD_WINDOWS, WindowSet
from tickloom.options import StreamOptions
from tickloom.sources import DocumentStore, Folder, Topic
from tickloom.streaming.runner import StreamingJob


def polls_to_store(
    spark: SparkSession,
    responses: Folder,
    ticks: Topic,
    stats: Topic,
    scores: Topic,
    higher: Topic,
    lower: Topic,
    store: DocumentStore,
    quarantine: str,
    options: StreamOptions,
    ladder: WindowSet = STANDARD_WINDOWS,
    horizon_seconds: int = HORIZON_SECONDS,
    lateness_seconds: int = LATENESS_SECONDS,
) -> StreamingJob:
    """Run all stages from poll responses to stored z-scores and published wait times, stopping all if one fails.

    Each stage has its own checkpoint and reads its topic from the earliest offset, so it does not miss messages
    published before it started. Rejected records are written to subdirectories of ``quarantine``.
    """
    response_quarantine_sink = response_quarantine(f"{quarantine}/responses")
    tick_quarantine_sink = message_quarantine(f"{quarantine}/ticks")
    stage_options = options.for_stage
    extract_job = extract_ticks(
        spark, responses, ticks, response_quarantine_sink, stage_options("extract")
    )
    score_job = publish_stats_and_zscores(
        spark, ticks, stats, scores, stage_options("score"), ladder, lateness_seconds
    )
    wait_job = publish_waits(
        spark,
        ticks,
        higher,
        lower,
        tick_quarantine_sink,
        stage_options("wait"),
        horizon_seconds,
        lateness_seconds,
    )
    load_job = load_zscores(spark, scores, store, stage_options("load"), ladder)
    return extract_job.then(score_job, wait_job).then(load_job)
