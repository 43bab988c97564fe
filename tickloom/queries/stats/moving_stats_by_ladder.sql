WITH @usable_rows,
window_ticks AS (
    SELECT symbol, price, rung_id AS label, window_seconds * 1000000::BIGINT AS span, us - us % span + span AS end_us
    FROM usable_rows, ladder_rungs WHERE window_seconds > 0
),
@stats_of_windows
SELECT rung_id, ladder_name, window_label, symbol, make_timestamp(end_us) AS window_end, tick_count, avg_price,
    std_price
FROM stats_of_windows JOIN ladder_rungs ON rung_id = label
