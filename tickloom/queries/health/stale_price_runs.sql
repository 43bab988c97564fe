WITH @distinct_ticks,
linked AS (
    SELECT *, coalesce(price = lag(price) OVER series AND us - lag(us) OVER series <= 30000000, false) AS goes_on
    FROM distinct_ticks WINDOW series AS (PARTITION BY symbol ORDER BY us, tick_id)
),
numbered AS (SELECT *, count(*) FILTER (NOT goes_on) OVER (PARTITION BY symbol ORDER BY us, tick_id) AS run FROM linked)
SELECT first(tick_id ORDER BY us, tick_id) AS first_tick_id, symbol, make_timestamp(min(us)) AS started_at,
    make_timestamp(max(us)) AS ended_at, min(price) AS price, count(*) AS tick_count
FROM numbered GROUP BY symbol, run HAVING max(us) - min(us) >= 30000000
