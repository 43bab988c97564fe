-- All columns but json_value, whose spelling is free.
WITH @checked_responses,
quotes AS (SELECT *, make_timestamp(epoch_us(received_at)) AS stamp FROM checked_responses WHERE reason IS NULL),
names AS (SELECT response_id, doc, unnest(json_keys(doc)) AS field_name FROM quotes),
fields AS (
    SELECT response_id, field_name, doc -> ('/' || field_name) AS content FROM names WHERE field_name NOT IN ('price', 'timestamp')
    UNION ALL SELECT response_id, 'price', to_json(price) FROM quotes
    UNION ALL SELECT response_id, 'timestamp', to_json(replace(strftime(stamp, '%Y-%m-%dT%H:%M:%S.%f+00:00'), '.000000', '')) FROM quotes
),
typed AS (
    SELECT *, CASE WHEN json_type(content) = 'VARCHAR' THEN 'string'
        WHEN json_type(content) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(json_type(content)) END AS kind
    FROM fields
)
SELECT response_id, field_name, kind AS json_type, CASE WHEN kind = 'string' THEN content ->> '$' END AS text_value,
    CASE WHEN kind = 'number' THEN (content ->> '$')::DOUBLE END AS number_value
FROM typed
