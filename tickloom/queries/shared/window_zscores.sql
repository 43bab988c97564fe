-- Reads "ticks".
WITH @window_stats, @second_prices
SELECT w.symbol, label, end_us, price, avg_price, std_price, (price - avg_price) / nullif(std_price, 0) AS zscore_price,
    strftime(make_timestamp(end_us), '%Y-%m-%dT%H:%M:%S.000Z') AS end_text
FROM window_stats w JOIN second_prices p ON p.symbol = w.symbol AND second_us = end_us
