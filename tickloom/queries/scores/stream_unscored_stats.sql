WITH @closed_stats_with_prices
SELECT message_id, symbol, make_timestamp(second_us) AS window_end, coalesce(list_count(stats), 0)::INT AS entry_count
FROM closed_stats_with_prices WHERE price IS NULL
