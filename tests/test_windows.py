"""Test window statistics and z-scores on inputs whose results can be verified by hand."""

from __future__ import annotations

import random
import statistics

import pytest
from pyspark.sql import functions as F

from tests.builders import BASE_TIME, timestamp_at, make_tick_df, values
from tickloom.ladder import SHORT_WINDOWS, STANDARD_WINDOWS, WindowSet
from tickloom.operators import moving
from tickloom.operators.encode import keyed_messages, pack_stats
from tickloom.operators.zscore import trailing_zscores, zscores

WINDOWS_30S_1M = WindowSet.of("1m", "30s")


def test_window_set_properties_and_parsing():
    assert WINDOWS_30S_1M.labels == ("30s", "1m")
    assert (
        STANDARD_WINDOWS.grain,
        STANDARD_WINDOWS.cycle,
        SHORT_WINDOWS.grain,
        SHORT_WINDOWS.cycle,
    ) == (30, 3600, 5, 300)
    assert WindowSet.parse(str(STANDARD_WINDOWS)) == STANDARD_WINDOWS


@pytest.mark.parametrize("text", ["", "0s", "30", "1M", "30s,30s", "1m'"])
def test_rejects_invalid_window_sets(text):
    with pytest.raises(ValueError):
        WindowSet.parse(text)


def test_windows_are_end_exclusive_and_grouped_by_symbol(spark):
    ticks_df = make_tick_df(
        spark,
        [("A", 0, 1), ("a", 5, 100), ("A", 29.999999, 3), ("A", 30, 8), ("A", 95, 4)],
    )
    stats_df = moving.moving_stats(ticks_df, WINDOWS_30S_1M).filter("symbol = 'A'")
    assert values(stats_df, "window_end", "window_label", *moving.STATS_COLUMNS) == [
        (timestamp_at(30), "30s", 2, 2.0, pytest.approx(2**0.5)),
        (timestamp_at(60), "1m", 3, 4.0, pytest.approx(13**0.5)),
        (timestamp_at(60), "30s", 1, 8.0, None),
        (timestamp_at(120), "1m", 1, 4.0, None),
        (timestamp_at(120), "30s", 1, 4.0, None),
    ]


def test_tumbling_windows_align_before_unix_epoch(spark):
    epoch_offset = -BASE_TIME.timestamp()
    stats_df = moving.moving_stats(
        make_tick_df(spark, [("A", epoch_offset - 30.5, 1)]), WINDOWS_30S_1M
    )
    assert values(stats_df, "window_end", "window_label") == [
        (timestamp_at(epoch_offset - 30), "30s"),
        (timestamp_at(epoch_offset), "1m"),
    ]


def test_constant_prices_have_exactly_zero_stddev(spark):
    stats_df = moving.moving_stats(
        make_tick_df(spark, [("A", 7 * i, 0.1) for i in range(600)])
    )
    assert set(values(stats_df, "avg_price", "std_price")) == {(0.1, 0.0)}


def test_stddev_is_numerically_stable_for_large_prices(spark):
    rng = random.Random(1)
    prices = [80_000 + rng.randrange(3) / 1000 for _ in range(1200)]
    stats_df = moving.moving_stats(
        make_tick_df(spark, [("A", 3 * i, p) for i, p in enumerate(prices)])
    )
    assert values(stats_df.filter("window_label = '1h'"), "std_price") == [
        (pytest.approx(statistics.stdev(prices), 1e-7),)
    ]


def test_packed_messages_list_short_windows_first_and_omit_nulls(spark):
    stats_df = moving.moving_stats(
        make_tick_df(spark, [("A", 1, 5), ("A", 45, 5)]), WINDOWS_30S_1M
    )
    assert values(keyed_messages(pack_stats(stats_df)), "value")[1] == (
        '{"timestamp":"2026-03-17T00:01:00.000Z","symbol":"A",'
        '"stats":[{"window":"30s","avg_price":5.0},{"window":"1m","avg_price":5.0,"std_price":0.0}]}',
    )


def test_zscores_use_only_first_second_after_window_end(spark):
    varying_quotes = [
        ("A", 1, 1),
        ("A", 2, 2),
        ("A", 3, 3),
        ("A", 30, 4),
        ("A", 30.999999, 6),
        ("A", 31, 99),
        ("A", 61, 1),
    ]
    constant_quotes = [("B", 1, 5), ("B", 2, 5), ("B", 30, 6)]
    sparse_quotes = [("C", 1, 5), ("C", 30, 6), ("C", 90, 7)]
    scores_df = zscores(
        make_tick_df(spark, varying_quotes + constant_quotes + sparse_quotes),
        WINDOWS_30S_1M,
    )
    assert values(
        scores_df, "symbol", "window_label", "window_end", "price", "zscore_price"
    ) == [
        ("A", "30s", timestamp_at(30), 5.0, 3.0),
        ("B", "30s", timestamp_at(30), 6.0, None),
        ("C", "30s", timestamp_at(30), 6.0, None),
    ]


def test_tick_is_counted_in_every_overlapping_sliding_window(spark):
    stats_df = moving.sliding_stats(
        make_tick_df(spark, [("A", 10, 2)]), WINDOWS_30S_1M, slide_seconds=10
    )
    assert values(stats_df, "window_label", "window_end") == [
        *(("1m", timestamp_at(end)) for end in range(20, 80, 10)),
        *(("30s", timestamp_at(end)) for end in range(20, 50, 10)),
    ]


def test_outlier_outside_trailing_window_does_not_affect_zscores(spark):
    quotes = [
        ("A", 0, 1e15),
        ("A", 100, 1),
        ("A", 200, 2),
        ("A", 250, 3),
        ("A", 300.5, 4),
        ("A", 300.5, 0),
    ]
    scores_df = trailing_zscores(make_tick_df(spark, quotes)).filter("tick_id >= 4")
    assert values(
        scores_df, "tick_id", "baseline_count", "avg_price", "zscore_price"
    ) == [(4, 3, 2, 2), (5, 3, 2, -2)]


def test_window_table_supports_multiple_passes_and_non_nested_durations(
    spark, monkeypatch
):
    monkeypatch.setattr(moving, "LENGTHS_PER_PASS", 2)
    windows_df = spark.range(1).select(
        F.posexplode(F.lit([7, 11, 11, 13, 0, -5])).alias("rung_id", "window_seconds")
    )
    stats_df = moving.stats_by_rung(
        make_tick_df(spark, [("A", i, i) for i in range(40)]), windows_df
    )
    totals_df = stats_df.groupBy("rung_id").agg(
        F.sum("tick_count").alias("ticks"), F.max("tick_count").alias("most")
    )
    assert values(totals_df, "rung_id", "ticks", "most") == [
        (0, 40, 7),
        (1, 40, 11),
        (2, 40, 11),
        (3, 40, 13),
    ]
