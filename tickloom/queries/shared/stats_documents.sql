WITH messages AS (FROM stats_messages), @parsed_messages
SELECT message_id, arrived_us, symbol, us, us - us % 1000000 AS second_us, has_symbol AND us IS NOT NULL AS is_kept,
    from_json(doc -> 'stats', '[{"window": "VARCHAR", "avg_price": "DOUBLE", "std_price": "DOUBLE"}]') AS stats
FROM parsed_messages
