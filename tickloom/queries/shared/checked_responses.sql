WITH parsed AS (
    SELECT *, CASE WHEN json_valid(response_body) THEN response_body::JSON END AS doc FROM poll_responses
)
SELECT *, doc ->> 'symbol' AS symbol, try_cast(doc ->> 'price' AS DOUBLE) AS price,
    CASE
        WHEN http_status IS NULL THEN 'no_response'
        WHEN http_status >= 400 THEN 'http_error'
        WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
        WHEN json_type(doc, 'symbol') IS DISTINCT FROM 'VARCHAR' OR (doc ->> 'price') IS NULL THEN 'unexpected_format'
        WHEN isfinite(price) IS NOT TRUE THEN 'bad_price'
    END AS reason
FROM parsed
