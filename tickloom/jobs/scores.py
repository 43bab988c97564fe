"""Jobs that compute z-scores and raise alerts on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickloom.defaults import LATENESS_SECONDS
from tickloom.functions.times import format_iso_micros
from tickloom.ladder import STANDARD_WINDOWS, WindowSet
from tickloom.operators import decode
from tickloom.operators.encode import keyed_messages, pack_stats, pack_zscores
from tickloom.operators.zscore import filter_scored
from tickloom.options import StreamOptions
from tickloom.plans.scratch import cached
from tickloom.schemas import WINDOW_ZSCORE
from tickloom.sources import Console, Folder, Sink, Topic
from tickloom.streaming import gatherings, joins
from tickloom.streaming.closing import build_watermarked_job
from tickloom.streaming.runner import StreamingJob


def publish_zscores(
    spark: SparkSession,
    ticks: Topic,
    stats: Topic,
    scores: Topic,
    quarantine: Sink,
    options: StreamOptions,
    lateness_seconds: int = LATENESS_SECONDS,
    show: bool = False,
) -> StreamingJob:
    """Publish z-scores for each second's mean price, using the statistics published for that second.

    With ``show``, also print up to ten prices and their statistics per micro-batch.
    """

    def process_batch(matched_df: DataFrame, batch_name: str) -> None:
        scores.write(keyed_messages(joins.packed_zscores(matched_df)), batch_name)
        if show:
            Console(max_rows=10).write(joins.priced_stats(matched_df), batch_name)

    decoded_df = _read_ticks_and_stats(spark, ticks, stats, options)
    aggregation = gatherings.matched_seconds()
    return build_watermarked_job(
        decoded_df,
        aggregation,
        process_batch,
        options,
        lateness_seconds,
        aggregation.quarantining(quarantine),
    )


def watch_priced_stats(
    spark: SparkSession,
    ticks: Topic,
    stats: Topic,
    matches: Sink,
    options: StreamOptions,
    lateness_seconds: int = LATENESS_SECONDS,
) -> StreamingJob:
    """Write the joined prices and statistics that ``publish_zscores`` uses, and print up to ten per micro-batch."""

    def process_batch(matched_df: DataFrame, batch_name: str) -> None:
        with cached(joins.priced_stats(matched_df)) as priced_stats_df:
            matches.write(priced_stats_df, batch_name)
            Console(max_rows=10).write(priced_stats_df, batch_name)

    decoded_df = _read_ticks_and_stats(spark, ticks, stats, options)
    return build_watermarked_job(
        decoded_df,
        gatherings.matched_seconds(),
        process_batch,
        options,
        lateness_seconds,
    )


def report_unscored_stats(
    spark: SparkSession,
    ticks: Topic,
    stats: Topic,
    unscored: Sink,
    options: StreamOptions,
    lateness_seconds: int = LATENESS_SECONDS,
) -> StreamingJob:
    """Report statistics messages that have no z-score because there is no tick in the same second."""

    def process_batch(matched_df: DataFrame, batch_name: str) -> None:
        unscored.write(joins.unscored_stats(matched_df), batch_name)

    decoded_df = _read_ticks_and_stats(spark, ticks, stats, options)
    return build_watermarked_job(
        decoded_df,
        gatherings.matched_seconds(),
        process_batch,
        options,
        lateness_seconds,
    )


def _read_ticks_and_stats(
    spark: SparkSession, ticks: Topic, stats: Topic, options: StreamOptions
) -> DataFrame:
    """Return the union of the decoded tick and statistics streams.

    Data loss on the statistics topic is tolerated because it only causes missing scores. Data loss on the tick
    topic fails the job because it would produce incorrect prices.
    """
    ticks_df = decode.decode_ticks(ticks.read_stream(spark, options))
    stats_df = decode.decode_stats(
        stats.read_stream(spark, options, tolerate_loss=True)
    )
    return ticks_df.unionByName(stats_df, allowMissingColumns=True)


def zscore_folder(path: str) -> Folder:
    """Return the folder of z-scores and their underlying statistics, partitioned by window label."""
    return Folder(path, WINDOW_ZSCORE, ("window_label",))


def write_tick_zscores(
    spark: SparkSession,
    ticks: Topic,
    scores: Sink,
    options: StreamOptions,
    ladder: WindowSet = STANDARD_WINDOWS,
    lateness_seconds: int = LATENESS_SECONDS,
) -> StreamingJob:
    """Write one row per z-score, computed directly from ticks without an intermediate statistics topic."""

    def process_batch(closed_windows_df: DataFrame, batch_name: str) -> None:
        scores.write(filter_scored(closed_windows_df), batch_name)

    decoded_df = decode.decode_ticks(ticks.read_stream(spark, options))
    return build_watermarked_job(
        decoded_df,
        gatherings.window_scores(ladder),
        process_batch,
        options,
        lateness_seconds,
    )


def publish_stats_and_zscores(
    spark: SparkSession,
    ticks: Topic,
    stats: Topic,
    scores: Topic,
    options: StreamOptions,
    ladder: WindowSet = STANDARD_WINDOWS,
    lateness_seconds: int = LATENESS_SECONDS,
) -> StreamingJob:
    """Publish to the statistics and z-score topics from a single aggregation.

    Each score is emitted with its statistics instead of waiting for later statistics to advance the watermark.
    """

    def process_batch(closed_windows_df: DataFrame, batch_name: str) -> None:
        stats.write(keyed_messages(pack_stats(closed_windows_df, ladder)), batch_name)
        scores.write(
            keyed_messages(pack_zscores(filter_scored(closed_windows_df), ladder)),
            batch_name,
        )

    decoded_df = decode.decode_ticks(ticks.read_stream(spark, options))
    return build_watermarked_job(
        decoded_df,
        gatherings.window_scores(ladder),
        process_batch,
        options,
        lateness_seconds,
    )


def publish_alerts(
    spark: SparkSession,
    scores: Topic,
    alerts: Topic,
    options: StreamOptions,
    threshold: float = 3.0,
    quiet_seconds: int = 300,
    ladder: WindowSet = STANDARD_WINDOWS,
    lateness_seconds: int = LATENESS_SECONDS,
) -> StreamingJob:
    """Publish one alert when a symbol's z-scores breach the threshold, suppressing repeats while the breach lasts."""

    def process_batch(alerts_df: DataFrame, batch_name: str) -> None:
        alerts.write(
            keyed_messages(
                alerts_df.withColumn("timestamp", format_iso_micros("event_time")).drop(
                    "event_time"
                )
            ),
            batch_name,
        )

    decoded_df = decode.decode_zscores(
        scores.read_stream(spark, options, tolerate_loss=True)
    )
    aggregation = gatherings.debounced_alerts(threshold, quiet_seconds, ladder)
    return build_watermarked_job(
        decoded_df, aggregation, process_batch, options, lateness_seconds
    )
