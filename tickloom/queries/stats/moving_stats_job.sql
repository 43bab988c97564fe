WITH @topic_ticks, ticks AS (FROM topic_ticks), @window_stats
SELECT make_timestamp(end_us) AS "timestamp", symbol, label AS "window",
    (count(*) OVER (PARTITION BY symbol, end_us))::INT AS entry_count, avg_price, std_price
FROM window_stats WHERE end_us + 10000000 <= (SELECT max(us) FROM ticks)
