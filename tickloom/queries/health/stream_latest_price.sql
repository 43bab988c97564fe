WITH @topic_ticks
SELECT symbol, tick_id AS message_id, make_timestamp(us) AS event_time, price,
    count(*) OVER (PARTITION BY symbol) AS tick_count
FROM topic_ticks
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY us DESC, arrived_us DESC, tick_id DESC) = 1
