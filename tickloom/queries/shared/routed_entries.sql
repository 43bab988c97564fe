WITH @rungs, @zscore_payloads
SELECT message_id, arrived_us, place, symbol, time_text, us, is_kept, label, entry.zscore_price
FROM zscore_payloads, unnest(z_scores) WITH ORDINALITY AS entries(entry, place)
JOIN rungs ON label = entry."window"
