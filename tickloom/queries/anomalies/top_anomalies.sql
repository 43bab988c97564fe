WITH @current_documents
SELECT window_label, make_timestamp(us - us % 3600000000) AS hour_start,
    (row_number() OVER (PARTITION BY window_label, hour_start
    ORDER BY abs(z) DESC, us, document_id))::INT AS "position",
    document_id, symbol, make_timestamp(us) AS scored_at, z AS zscore_price
FROM current_documents WHERE z IS NOT NULL
QUALIFY "position" <= 10
