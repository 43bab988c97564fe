WITH firsts AS (
    FROM zscore_documents WHERE symbol IS NOT NULL AND window_label IS NOT NULL AND score_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY symbol, window_label, score_time ORDER BY inserted_at, document_id) = 1
),
quotes AS (SELECT symbol, event_time, arg_min(price, tick_id) AS price FROM price_ticks WHERE isfinite(price) AND price > 0 GROUP BY ALL),
signals AS (
    SELECT d.*, q.price, row_number() OVER (PARTITION BY d.symbol, window_label ORDER BY inserted_at, document_id) AS place
    FROM firsts d ASOF JOIN quotes q ON d.symbol = q.symbol AND d.inserted_at <= q.event_time
    WHERE isfinite(zscore_price)
),
-- Of the extreme signals that the same signal would close, only the first finds no trade open.
openings AS (
    SELECT a.*, min(b.place) AS closed_at
    FROM signals a LEFT JOIN signals b
        ON b.symbol = a.symbol AND b.window_label = a.window_label AND b.place > a.place AND sign(b.zscore_price) != sign(a.zscore_price)
    WHERE abs(a.zscore_price) >= 2 GROUP BY ALL
)
SELECT a.document_id AS entry_document_id, a.symbol, a.window_label, if(a.zscore_price > 0, 'short', 'long') AS side,
    a.price AS entry_price, b.document_id AS exit_document_id, b.price AS exit_price,
    -sign(a.zscore_price) * (b.price / a.price - 1) AS trade_return
FROM openings a LEFT JOIN signals b ON b.symbol = a.symbol AND b.window_label = a.window_label AND b.place = a.closed_at
QUALIFY row_number() OVER (PARTITION BY a.symbol, a.window_label, a.closed_at ORDER BY a.place) = 1
