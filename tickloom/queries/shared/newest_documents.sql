SELECT * FROM zscore_documents
WHERE score_time IS NOT NULL AND symbol IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY score_time, symbol, window_label
    ORDER BY inserted_at DESC, document_id DESC) = 1
