WITH RECURSIVE @distinct_ticks,
numbered AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY us, tick_id) AS n FROM distinct_ticks
),
smoothed AS (
    SELECT tick_id, symbol, us, n, price AS m, 0::DOUBLE AS v FROM numbered WHERE n = 1
    UNION ALL
    SELECT t.tick_id, t.symbol, t.us, t.n, m + 0.05 * (price - m), 0.95 * (v + 0.05 * (price - m) * (price - m))
    FROM smoothed s JOIN numbered t ON t.symbol = s.symbol AND t.n = s.n + 1
)
SELECT tick_id, symbol, make_timestamp(us) AS event_time, m AS ewm_price, sqrt(v) AS ewm_std FROM smoothed
