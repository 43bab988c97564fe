WITH @current_documents
SELECT symbol, window_label, count(*) AS document_count, count(z) AS score_count,
    count(*) FILTER (abs(z) >= 2) / nullif(count(z), 0) AS share_beyond_2,
    count(*) FILTER (abs(z) >= 3) / nullif(count(z), 0) AS share_beyond_3,
    median(z) AS median_zscore, list(abs(z) ORDER BY abs(z) NULLS LAST)[(count(z) * 95 + 99) // 100] AS p95_abs
FROM current_documents GROUP BY symbol, window_label
