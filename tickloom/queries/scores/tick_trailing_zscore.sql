WITH @distinct_ticks
SELECT tick_id, symbol, make_timestamp(us) AS event_time, price, count(*) OVER baseline AS baseline_count,
    avg(price) OVER baseline AS avg_price,
    CASE WHEN min(price) OVER baseline < max(price) OVER baseline
        THEN (price - avg(price) OVER baseline) / stddev_samp(price) OVER baseline
    END AS zscore_price
FROM distinct_ticks
WINDOW baseline AS (PARTITION BY symbol ORDER BY us RANGE BETWEEN 300000000 PRECEDING AND 1 PRECEDING)
