WITH @closed_stats_with_prices
SELECT make_timestamp(second_us) AS "timestamp", symbol, entry."window",
    (price - entry.avg_price) / nullif(entry.std_price, 0) AS zscore_price
FROM closed_stats_with_prices, unnest(stats) AS entries(entry)
WHERE price IS NOT NULL AND entry IS NOT NULL
