WITH @distinct_ticks, ticks AS (FROM distinct_ticks), @marked_ticks, @rungs
SELECT tick_id, symbol, make_timestamp(us) AS event_time, (mark - us) / 1e6 AS seconds_behind,
    (count(*) FILTER (us - us % span + span + 10000000 <= mark))::INT AS windows_closed
FROM marked_ticks, rungs WHERE mark - us > 10000000 GROUP BY ALL
