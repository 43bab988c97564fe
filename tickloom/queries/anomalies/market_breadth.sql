WITH @current_documents
SELECT window_label, make_timestamp(us) AS scored_at, count(*) AS symbol_count, count(*) FILTER (z >= 2) AS above_count,
    count(*) FILTER (z <= -2) AS below_count, median(z) AS median_zscore
FROM current_documents WHERE z IS NOT NULL GROUP BY ALL
