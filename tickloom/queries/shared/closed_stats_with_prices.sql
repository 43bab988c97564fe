-- The kept statistics messages of the seconds that both topics have passed, with that second's mean price if any.
WITH @topic_ticks, ticks AS (FROM topic_ticks), @second_prices, @stats_documents
SELECT message_id, symbol, second_us, stats, price
FROM stats_documents LEFT JOIN second_prices USING (symbol, second_us)
WHERE is_kept
    AND second_us + 10000000 <= (SELECT max(second_us) FROM second_prices)
    AND second_us + 10000000 <= (SELECT max(second_us) FROM stats_documents WHERE is_kept)
