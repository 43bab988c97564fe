WITH @topic_ticks
SELECT DISTINCT symbol, make_timestamp(us) AS event_time, price FROM topic_ticks
