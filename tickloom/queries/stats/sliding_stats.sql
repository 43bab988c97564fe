WITH @usable_rows, @rungs,
window_ticks AS (
    SELECT symbol, price, label, span, us - us % 30000000 + ahead AS end_us
    FROM usable_rows, (SELECT *, unnest(generate_series(30000000, span, 30000000)) AS ahead FROM rungs)
),
@stats_of_windows
SELECT symbol, label AS window_label, make_timestamp(end_us) AS window_end, tick_count, avg_price, std_price
FROM stats_of_windows
