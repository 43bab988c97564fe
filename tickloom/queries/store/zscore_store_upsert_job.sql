WITH @last_entries, @newest_documents
SELECT score_time AS "timestamp", symbol, window_label AS "window",
    CASE WHEN message_id IS NULL THEN d.zscore_price ELSE e.zscore_price END AS zscore_price,
    CASE WHEN message_id IS NULL THEN 'kept' WHEN document_id IS NULL THEN 'inserted' ELSE 'updated' END AS action
FROM last_entries e FULL JOIN newest_documents d USING (score_time, symbol, window_label)
