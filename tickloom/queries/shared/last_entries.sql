WITH @routed_entries
SELECT time_text AS score_time, symbol, label AS window_label, zscore_price, message_id FROM routed_entries
WHERE time_text IS NOT NULL AND symbol IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY time_text, symbol, label
    ORDER BY arrived_us DESC, message_id DESC, place DESC) = 1
