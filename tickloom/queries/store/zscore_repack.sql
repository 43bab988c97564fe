-- All columns but value, whose spelling is free.
WITH @newest_documents, @rungs
SELECT score_time AS "timestamp", symbol,
    list({'window': label, 'zscore_price': CASE WHEN isfinite(zscore_price) THEN zscore_price END}
    ORDER BY span) AS z_scores
FROM newest_documents JOIN rungs ON label = window_label
GROUP BY ALL
