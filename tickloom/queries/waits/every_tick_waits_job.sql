WITH @topic_ticks,
arrivals AS (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY arrived_us, tick_id) AS arrives FROM topic_ticks),
stays AS (
    SELECT a.*, coalesce(min(b.arrives), 1e18) AS leaves
    FROM arrivals a LEFT JOIN arrivals b ON b.symbol = a.symbol AND b.arrives > a.arrives AND b.us > a.us + 20000000
    GROUP BY ALL
),
waits AS (
    SELECT a.tick_id, a.symbol, a.us,
        min(b.us - a.us) FILTER (b.price > a.price) AS higher, min(b.us - a.us) FILTER (b.price < a.price) AS lower
    FROM stays a LEFT JOIN stays b
        ON b.symbol = a.symbol AND b.us > a.us AND b.us <= a.us + 20000000 AND b.arrives < a.leaves AND a.arrives < b.leaves
    GROUP BY ALL
),
sides AS (SELECT *, unnest(['higher', 'lower']) AS topic, unnest([higher, lower]) AS wait FROM waits)
SELECT tick_id AS message_id, topic, symbol, make_timestamp(us) AS "timestamp",
    coalesce((wait + 500) // 1000 / 1000, 20) AS wait_seconds
FROM sides
