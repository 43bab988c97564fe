WITH @usable_rows, ticks AS (FROM usable_rows), @window_stats
SELECT symbol, label AS window_label, make_timestamp(end_us - span) AS window_start,
    make_timestamp(end_us) AS window_end,
    tick_count, avg_price, std_price
FROM window_stats
