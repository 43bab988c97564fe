WITH @usable_rows, ticks AS (FROM usable_rows), @window_ticks, @stats_of_windows,
ages AS (
    SELECT symbol, label, end_us, count(*) FILTER (arrived_us < epoch_us(TIMESTAMP '2026-03-17 00:07:10')) AS old_count
    FROM window_ticks GROUP BY ALL
)
SELECT symbol, label AS window_label, make_timestamp(end_us) AS window_end, tick_count, avg_price, std_price,
    CASE old_count WHEN 0 THEN 'inserted' WHEN tick_count THEN 'kept' ELSE 'updated' END AS action
FROM stats_of_windows JOIN ages USING (symbol, label, end_us)
