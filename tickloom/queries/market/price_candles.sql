WITH @usable_rows, ticks AS (FROM usable_rows), @window_ticks
SELECT symbol, label AS window_label, make_timestamp(end_us) AS window_end,
    first(price ORDER BY us, tick_id) AS open_price,
    max(price) AS high_price, min(price) AS low_price, last(price ORDER BY us, tick_id) AS close_price,
    count(*) AS tick_count
FROM window_ticks GROUP BY ALL
