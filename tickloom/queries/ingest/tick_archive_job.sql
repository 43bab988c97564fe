WITH @topic_ticks
SELECT tick_id AS message_id, symbol, price, make_timestamp(us) AS event_time, make_timestamp(arrived_us) AS arrived_at,
    event_time::DATE AS event_date, hour(event_time)::INT AS event_hour
FROM topic_ticks
