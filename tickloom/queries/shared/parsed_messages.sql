-- Reads "messages". doc is null unless the payload is a JSON object.
WITH texts AS (SELECT *, try(decode(payload)) AS body FROM messages),
documents AS (
    SELECT *, CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' THEN body::JSON END END AS doc
    FROM texts
),
spelled AS (
    SELECT *, doc ->> 'symbol' AS symbol, doc ->> 'timestamp' AS time_text, epoch_us(appended_at) AS arrived_us,
        coalesce(json_type(doc, 'symbol') = 'VARCHAR', false) AS has_symbol
    FROM documents
),
@timed
FROM timed
