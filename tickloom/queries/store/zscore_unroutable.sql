WITH @zscore_payloads, @rungs
SELECT message_id, 0 AS "position", CASE WHEN doc IS NULL THEN 'malformed' ELSE 'no_scores' END AS reason,
    NULL::VARCHAR AS window_label
FROM zscore_payloads WHERE coalesce(len(z_scores), 0) = 0
UNION ALL
SELECT message_id, place::INT,
    CASE WHEN entry IS NULL THEN 'null_entry' WHEN entry."window" IS NULL THEN 'no_window' ELSE 'unknown_window' END,
    entry."window"
FROM zscore_payloads, unnest(z_scores) WITH ORDINALITY AS entries(entry, place)
WHERE NOT EXISTS (FROM rungs WHERE label = entry."window")
