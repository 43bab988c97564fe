WITH @distinct_ticks,
instants AS (SELECT symbol, us, arg_max(price, tick_id) AS price FROM distinct_ticks GROUP BY ALL),
spans AS (SELECT *, least(lead(us) OVER (PARTITION BY symbol ORDER BY us), us + 30000000) AS until_us FROM instants),
parts AS (
    SELECT symbol, price, (us // 60000000 + later) * 60000000 AS minute_us,
        least(until_us, minute_us + 60000000) - greatest(us, minute_us) AS stood
    FROM spans, generate_series(0, 1) AS minutes(later)
)
SELECT symbol, make_timestamp(minute_us) AS minute_start, sum(stood) / 1e6 AS covered_seconds,
    sum(price * stood) / sum(stood) AS weighted_price
FROM parts WHERE stood > 0 GROUP BY ALL
