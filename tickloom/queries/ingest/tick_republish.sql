-- All columns but value, whose spelling is free.
WITH @distinct_ticks
SELECT tick_id, symbol, price,
    replace(strftime(make_timestamp(us), '%Y-%m-%dT%H:%M:%S.%f+00:00'), '.000000', '') AS "timestamp"
FROM distinct_ticks
