WITH @distinct_ticks,
candidates AS (
    SELECT *, (us // 1000000 + later) * 1000000 AS grid_us FROM distinct_ticks, generate_series(0, 30) AS seconds(later)
)
SELECT symbol, make_timestamp(grid_us) AS grid_time, tick_id, price, (grid_us - us) / 1e6 AS age_seconds
FROM candidates WHERE grid_us >= us AND grid_us - us < 30000000
QUALIFY row_number() OVER (PARTITION BY symbol, grid_us ORDER BY us DESC, tick_id DESC) = 1
