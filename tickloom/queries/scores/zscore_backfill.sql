WITH @usable_rows, ticks AS (FROM usable_rows), @window_zscores
SELECT symbol, label AS window_label, make_timestamp(end_us) AS window_end, price, avg_price, std_price, zscore_price
FROM window_zscores
