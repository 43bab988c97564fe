WITH @usable_rows, ticks AS (FROM usable_rows WHERE price > 0), @window_zscores, @second_prices,
pairs AS (
    SELECT z.symbol, label, zscore_price AS x, 10000 * (later.price / z.price - 1) AS y
    FROM window_zscores z JOIN second_prices later ON later.symbol = z.symbol AND second_us = end_us + 30000000
    WHERE zscore_price IS NOT NULL
),
lines AS (
    SELECT symbol, label, count(*) AS pair_count, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept
    FROM pairs GROUP BY ALL HAVING count(*) >= 10 AND var_samp(x) > 1e-6
)
SELECT symbol, label AS window_label, pair_count, slope, intercept, sqrt(avg(pow(y - intercept - slope * x, 2))) AS rmse
FROM pairs JOIN lines USING (symbol, label) GROUP BY ALL
