WITH @topic_ticks,
linked AS (SELECT *, us - lag(us) OVER (PARTITION BY symbol ORDER BY us) AS silence FROM topic_ticks),
numbered AS (
    SELECT *, count(*) FILTER (silence > 30000000) OVER (PARTITION BY symbol ORDER BY us) AS session_no
    FROM linked
)
SELECT symbol, make_timestamp(min(us)) AS first_tick_at, make_timestamp(max(us)) AS last_tick_at,
    count(*) AS tick_count,
    avg(price) AS avg_price
FROM numbered GROUP BY symbol, session_no
HAVING max(us) + 40000000 <= (SELECT max(us) FROM topic_ticks)
