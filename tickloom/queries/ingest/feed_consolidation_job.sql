WITH @checked_responses, @topic_ticks,
quotes AS (
    SELECT 'poll' AS feed, response_id AS id, symbol, price, epoch_us(received_at) AS us FROM checked_responses WHERE reason IS NULL
    UNION ALL SELECT 'topic', tick_id, symbol, price, us FROM topic_ticks
    UNION ALL SELECT 'archive', tick_id, symbol, price, epoch_us(event_time) FROM price_ticks
),
seconds AS (
    SELECT symbol, make_timestamp(us // 1000000 * 1000000) AS second_start,
        last(price ORDER BY us, id) FILTER (feed = 'poll') AS poll_price,
        last(price ORDER BY us, id) FILTER (feed = 'topic') AS topic_price,
        last(price ORDER BY us, id) FILTER (feed = 'archive') AS archive_price
    FROM quotes WHERE symbol IS NOT NULL AND us IS NOT NULL AND isfinite(price) AND price > 0
    GROUP BY ALL
)
SELECT * EXCLUDE (three), list_count(three)::INT AS feed_count, list_median(three) AS price,
    (list_max(three) - list_min(three)) / price AS relative_spread
FROM (SELECT *, [poll_price, topic_price, archive_price] AS three FROM seconds)
