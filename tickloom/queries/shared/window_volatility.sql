WITH @usable_rows
SELECT symbol, us - us % 300000000 + 300000000 AS end_us, ln(stddev_samp(price) / avg(price)) AS log_volatility,
    count(*) AS tick_count
FROM usable_rows WHERE price > 0
GROUP BY ALL HAVING min(price) < max(price)
