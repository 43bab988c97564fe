-- All columns but the learned p_higher.
WITH @distinct_ticks, ticks AS (FROM distinct_ticks), @tick_waits
SELECT tick_id, symbol, CASE WHEN higher_is_first THEN 1 WHEN lower_is_first THEN 0 END AS label
FROM tick_waits WHERE us >= epoch_us(TIMESTAMP '2026-03-17')
