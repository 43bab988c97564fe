WITH @checked_tick_messages,
broken AS (
    SELECT message_id, doc,
        [list_filter(json_keys(doc), lambda k: lower(k) = f) FOR f IN ['symbol', 'price', 'timestamp']] AS alike
    FROM checked_tick_messages WHERE reason IS NOT NULL
),
named AS (
    SELECT *, if(len(alike[1]) = 1, alike[1][1], 'symbol') AS s, if(len(alike[2]) = 1, alike[2][1], 'price') AS p,
        if(len(alike[3]) = 1, alike[3][1], 'timestamp') AS t
    FROM broken
),
spelled AS (
    SELECT message_id, s || p || t != 'symbolpricetimestamp' AS has_case,
        regexp_full_match(doc ->> p, '-?\d+,\d+') AS has_comma,
        CASE WHEN json_type(doc -> s) = 'VARCHAR' THEN doc ->> s END AS symbol,
        try_cast(if(has_comma, replace(doc ->> p, ',', '.'), doc ->> p) AS DOUBLE) AS price,
        doc ->> t AS time_text,
        json_type(doc -> t) = 'UBIGINT' AND try_cast(time_text AS HUGEINT) <= 253402300799999 AS has_millis
    FROM named
),
@timed,
repaired AS (
    SELECT message_id, symbol, price, make_timestamp(if(has_millis, time_text::BIGINT * 1000, us)) AS event_time,
        list_filter([if(has_case, 'field_case', NULL), if(has_comma, 'decimal_comma', NULL), if(has_millis, 'epoch_millis', NULL)],
            lambda r: r IS NOT NULL) AS repairs
    FROM timed WHERE symbol IS NOT NULL AND isfinite(price) AND event_time IS NOT NULL
)
SELECT message_id, if(repairs IS NULL, 'parked', 'repaired') AS status, repairs, symbol, price, event_time
FROM broken LEFT JOIN repaired USING (message_id)
