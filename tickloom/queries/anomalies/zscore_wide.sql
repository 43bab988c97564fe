WITH @current_documents, @rungs
SELECT symbol, make_timestamp(us) AS scored_at,
    max(z) FILTER (label = '30s') AS z_30s, max(z) FILTER (label = '1m') AS z_1m, max(z) FILTER (label = '5m') AS z_5m,
    max(z) FILTER (label = '15m') AS z_15m, max(z) FILTER (label = '30m') AS z_30m,
    max(z) FILTER (label = '1h') AS z_1h,
    count(*)::INT AS labels_present
FROM current_documents JOIN rungs ON label = window_label
GROUP BY ALL
