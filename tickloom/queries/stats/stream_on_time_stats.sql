WITH @topic_ticks, @rungs,
window_ticks AS (SELECT *, us - us % span + span AS end_us FROM topic_ticks, rungs
    WHERE arrived_us < end_us + 10000000),
@stats_of_windows
SELECT symbol, label AS window_label, make_timestamp(end_us) AS window_end, tick_count, avg_price, std_price
FROM stats_of_windows WHERE end_us + 10000000 <= (SELECT max(arrived_us) FROM topic_ticks)
