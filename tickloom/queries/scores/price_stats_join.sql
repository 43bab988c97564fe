WITH @closed_stats_with_prices
SELECT message_id, make_timestamp(second_us) AS "timestamp", symbol, price, stats
FROM closed_stats_with_prices WHERE price IS NOT NULL
