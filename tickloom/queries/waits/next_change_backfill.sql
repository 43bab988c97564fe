WITH @distinct_ticks, ticks AS (FROM distinct_ticks), @tick_waits
SELECT tick_id, symbol, make_timestamp(us) AS event_time, higher_window, lower_window,
    higher IS NOT NULL AS found_higher, lower IS NOT NULL AS found_lower
FROM tick_waits
