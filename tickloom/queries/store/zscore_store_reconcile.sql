WITH @rungs, @last_entries, @newest_documents,
classed AS (
    SELECT symbol, window_label,
        CASE
            WHEN document_id IS NULL THEN 'topic'
            WHEN message_id IS NULL THEN 'store'
            WHEN e.zscore_price IS NOT DISTINCT FROM d.zscore_price THEN 'same'
            ELSE 'different'
        END AS found
    FROM last_entries e FULL JOIN newest_documents d USING (score_time, symbol, window_label)
    WHERE window_label IN (SELECT label FROM rungs)
)
SELECT symbol, window_label, count(*) FILTER (found = 'topic') AS topic_only,
    count(*) FILTER (found = 'store') AS store_only,
    count(*) FILTER (found = 'same') AS matching, count(*) FILTER (found = 'different') AS differing
FROM classed GROUP BY ALL
