WITH spelled AS (SELECT *, score_time AS time_text FROM zscore_documents), @timed
SELECT document_id, symbol, window_label, us, CASE WHEN isfinite(zscore_price) THEN zscore_price END AS z
FROM timed
WHERE symbol IS NOT NULL AND us IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY symbol, window_label, us ORDER BY inserted_at DESC, document_id DESC) = 1
