WITH @usable_rows,
means AS (
    SELECT symbol, (us // 30000000 + later) * 30000000 AS at_us, avg(price) FILTER (later <= 2) AS short_avg,
        avg(price) AS long_avg
    FROM usable_rows, generate_series(1, 10) AS steps(later) GROUP BY ALL
)
SELECT symbol, make_timestamp(at_us) AS crossed_at,
    CASE WHEN short_avg > long_avg THEN 'up' ELSE 'down' END AS direction,
    short_avg, long_avg
FROM means WHERE abs(short_avg - long_avg) > 1e-9 * abs(long_avg)
QUALIFY direction <> lag(direction) OVER (PARTITION BY symbol ORDER BY at_us)
