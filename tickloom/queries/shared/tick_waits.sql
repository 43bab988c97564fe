-- Reads "ticks". Compares every tick with all ticks of the following 20 seconds.
WITH pairs AS (
    SELECT base.tick_id, base.price AS base_price, later.us - base.us AS wait, later.price, later.tick_id AS later_id
    FROM (SELECT *, us // 20000000 + unnest([0, 1]) AS bucket FROM ticks) base
    JOIN ticks later ON later.symbol = base.symbol AND later.us // 20000000 = base.bucket
    WHERE later.us - base.us BETWEEN 1 AND 20000000
),
found AS (
    SELECT tick_id,
        min(wait) FILTER (price > base_price) AS higher,
        min(wait) FILTER (price < base_price) AS lower,
        (min([wait, later_id]) FILTER (price > base_price))[2] AS higher_id
    FROM pairs GROUP BY tick_id
)
SELECT *,
    coalesce(floor(higher / 1000 + 0.5) / 1000, 20) AS higher_window,
    coalesce(floor(lower / 1000 + 0.5) / 1000, 20) AS lower_window,
    coalesce(higher, 1e18) < coalesce(lower, 1e18) AS higher_is_first,
    coalesce(lower, 1e18) < coalesce(higher, 1e18) AS lower_is_first
FROM ticks LEFT JOIN found USING (tick_id)
