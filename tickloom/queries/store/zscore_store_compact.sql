WITH grouped AS (
    SELECT *, CASE WHEN score_time IS NULL OR symbol IS NULL THEN document_id END AS loner FROM zscore_documents
)
SELECT document_id, score_time, symbol, window_label, zscore_price, count(*) OVER same_key AS copies,
    count(DISTINCT [zscore_price]) OVER same_key > 1 AS conflicting
FROM grouped
WINDOW same_key AS (PARTITION BY score_time, symbol, window_label, loner)
QUALIFY row_number() OVER (same_key ORDER BY inserted_at DESC, document_id DESC) = 1
