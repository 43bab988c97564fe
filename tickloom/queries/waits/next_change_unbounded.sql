WITH @distinct_ticks,
numbered AS (SELECT *, row_number() OVER (ORDER BY us, tick_id) AS n FROM distinct_ticks),
found AS (
    SELECT base.n,
        min(later.n) FILTER (later.price > base.price) AS higher_n,
        min(later.n) FILTER (later.price < base.price) AS lower_n
    FROM numbered base JOIN numbered later ON later.symbol = base.symbol AND later.us > base.us
    GROUP BY base.n
)
SELECT t.tick_id, t.symbol, h.tick_id AS higher_tick_id, (h.us - t.us) / 1e6 AS higher_seconds,
    l.tick_id AS lower_tick_id, (l.us - t.us) / 1e6 AS lower_seconds
FROM numbered t
LEFT JOIN found ON found.n = t.n
LEFT JOIN numbered h ON h.n = higher_n
LEFT JOIN numbered l ON l.n = lower_n
