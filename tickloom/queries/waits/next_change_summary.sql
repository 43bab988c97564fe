WITH @distinct_ticks, ticks AS (FROM distinct_ticks), @tick_waits
SELECT symbol, make_timestamp(us - us % 300000000 + 300000000) AS window_end, count(*) AS tick_count,
    count(*) FILTER (higher_is_first) AS higher_first, count(*) FILTER (lower_is_first) AS lower_first,
    count(*) FILTER (higher IS NULL AND lower IS NULL) AS unchanged,
    avg(coalesce(higher / 1e6, 20)) AS avg_higher_window, avg(coalesce(lower / 1e6, 20)) AS avg_lower_window
FROM tick_waits GROUP BY ALL
