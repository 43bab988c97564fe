-- All columns but the learned regime.
WITH @window_volatility
SELECT symbol, make_timestamp(end_us) AS window_end, log_volatility, tick_count FROM window_volatility
