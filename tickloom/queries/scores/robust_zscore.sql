WITH @usable_rows, ticks AS (FROM usable_rows), @window_ticks, @second_prices,
centred AS (SELECT *, median(price) OVER (PARTITION BY symbol, label, end_us) AS median_price FROM window_ticks),
spreads AS (
    SELECT symbol, label, end_us, median_price, median(abs(price - median_price)) AS mad_price FROM centred GROUP BY ALL
)
SELECT w.symbol, label AS window_label, make_timestamp(end_us) AS window_end, price, median_price, mad_price,
    (price - median_price) / (1.4826 * nullif(mad_price, 0)) AS robust_zscore
FROM spreads w JOIN second_prices p ON p.symbol = w.symbol AND second_us = end_us
