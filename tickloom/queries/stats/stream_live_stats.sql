WITH @topic_ticks, ticks AS (FROM topic_ticks), @window_stats
SELECT symbol, label AS window_label, make_timestamp(end_us) AS window_end, tick_count, avg_price, std_price,
    end_us + 10000000 <= (SELECT max(us) FROM ticks) AS is_closed
FROM window_stats
