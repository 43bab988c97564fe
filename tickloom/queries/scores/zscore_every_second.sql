WITH @usable_rows, ticks AS (FROM usable_rows), @rungs, @window_stats, @second_prices
SELECT s.symbol, make_timestamp(second_us) AS second_start, s.label AS window_label,
    make_timestamp(end_us) AS window_end,
    price, (price - avg_price) / nullif(std_price, 0) AS zscore_price
FROM (FROM second_prices, rungs) s
ASOF JOIN window_stats w ON w.symbol = s.symbol AND w.label = s.label AND second_us >= end_us
