WITH @stats_documents
SELECT message_id, place::INT AS "position", make_timestamp(us) AS window_end, symbol, entry."window" AS window_label,
    entry.avg_price, entry.std_price
FROM stats_documents, unnest(stats) WITH ORDINALITY AS entries(entry, place)
WHERE entry IS NOT NULL
