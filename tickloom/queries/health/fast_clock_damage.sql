WITH @distinct_ticks,
led AS (
    SELECT *, max({'us': us, 'symbol': symbol}) OVER (ORDER BY arrived_us, tick_id) AS leader FROM distinct_ticks
)
SELECT leader.symbol, max(leader.us - arrived_us) / 1e6 AS max_lead_seconds, count(*) AS exposed_ticks,
    count(*) FILTER (leader.us - us > 10000000 AND arrived_us - us <= 10000000) AS ticks_made_late
FROM led WHERE leader.us > arrived_us
GROUP BY leader.symbol
