WITH @distinct_ticks,
closes AS (
    SELECT symbol, us - us % 1000000 AS second_us, last(price ORDER BY us, tick_id) AS price
    FROM distinct_ticks WHERE price > 0 GROUP BY ALL
),
ticks AS (
    SELECT symbol, second_us AS us, ln(price / lag(price) OVER (PARTITION BY symbol ORDER BY second_us)) AS change
    FROM closes
),
@window_ticks
SELECT symbol, label AS window_label, make_timestamp(end_us) AS window_end, count(*) AS return_count,
    sqrt(sum(change * change)) AS realized_volatility, max(abs(change)) AS max_abs_return
FROM window_ticks WHERE change IS NOT NULL GROUP BY ALL
