WITH messages AS (FROM tick_messages), @parsed_messages
SELECT *, try_cast(doc ->> 'price' AS DOUBLE) AS price,
    CASE
        WHEN coalesce(octet_length(payload), 0) = 0 THEN 'empty'
        WHEN doc IS NULL THEN 'malformed'
        WHEN NOT has_symbol THEN 'no_symbol'
        WHEN (doc ->> 'price') IS NULL THEN 'no_price'
        WHEN isfinite(price) IS NOT TRUE THEN 'bad_price'
        WHEN time_text IS NULL THEN 'no_timestamp'
        WHEN us IS NULL THEN 'bad_timestamp'
    END AS reason
FROM parsed_messages
