-- All columns but the learned forecast.
WITH @window_volatility
SELECT w.symbol, make_timestamp(w.end_us) AS window_end, w.log_volatility, earlier.log_volatility AS baseline
FROM window_volatility w JOIN window_volatility earlier
    ON earlier.symbol = w.symbol AND earlier.end_us = w.end_us - 300000000
WHERE earlier.end_us >= epoch_us(TIMESTAMP '2026-03-17')
