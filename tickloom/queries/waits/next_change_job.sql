WITH @topic_ticks, ticks AS (FROM topic_ticks), @tick_waits
SELECT tick_id AS message_id, symbol, make_timestamp(us) AS "timestamp", higher_window, lower_window
FROM tick_waits WHERE us + 30000000 < (SELECT max(us) FROM ticks)
