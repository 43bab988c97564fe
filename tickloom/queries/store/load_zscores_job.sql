WITH @routed_entries
SELECT 'price-zscore-' || label AS collection_name, time_text AS "timestamp", symbol, label AS "window", zscore_price
FROM routed_entries
