WITH messages AS (FROM zscore_messages), @parsed_messages
SELECT message_id, arrived_us, symbol, time_text, us, doc, has_symbol AND us IS NOT NULL AS is_kept,
    from_json(doc -> 'z_scores', '[{"window": "VARCHAR", "zscore_price": "DOUBLE"}]') AS z_scores
FROM parsed_messages
