-- Reads "window_ticks".
SELECT symbol, label, span, end_us, count(*) AS tick_count, favg(price) AS avg_price,
    CASE WHEN min(price) < max(price) THEN stddev_samp(price) WHEN count(*) > 1 THEN 0 END AS std_price
FROM window_ticks
GROUP BY symbol, label, span, end_us
