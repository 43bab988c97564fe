WITH copies AS (SELECT *, row_number() OVER (PARTITION BY tick_id) AS copy_no FROM price_ticks),
classed AS (
    SELECT epoch_us(arrived_at) AS us,
        CASE
            WHEN copy_no > 1 THEN 'rewritten'
            WHEN symbol IS NULL OR event_time IS NULL OR isfinite(price) IS NOT TRUE THEN 'unusable'
            WHEN row_number() OVER (PARTITION BY symbol, event_time, price ORDER BY arrived_at, tick_id, copy_no) > 1
                THEN 'resent'
            WHEN row_number() OVER (PARTITION BY symbol, event_time, isfinite(price)
                ORDER BY arrived_at, tick_id, copy_no) > 1
                THEN 'conflicting'
            ELSE 'clean'
        END AS class
    FROM copies
)
SELECT make_timestamp(us - us % 3600000000) AS hour_start, count(*) AS row_count,
    count(*) FILTER (class = 'rewritten') AS rewritten, count(*) FILTER (class = 'unusable') AS unusable,
    count(*) FILTER (class = 'resent') AS resent, count(*) FILTER (class = 'conflicting') AS conflicting,
    count(*) FILTER (class = 'clean') AS clean
FROM classed GROUP BY ALL
