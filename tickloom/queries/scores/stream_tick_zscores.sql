WITH @topic_ticks, ticks AS (FROM topic_ticks), @window_zscores
SELECT symbol, label AS window_label, make_timestamp(end_us) AS window_end, price, zscore_price
FROM window_zscores WHERE end_us + 10000000 <= (SELECT max(us) FROM ticks)
