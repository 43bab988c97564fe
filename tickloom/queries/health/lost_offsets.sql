WITH messages AS (
    SELECT 'tick_messages' AS topic, * FROM tick_messages
    UNION ALL SELECT 'stats_messages', * FROM stats_messages
    UNION ALL SELECT 'zscore_messages', * FROM zscore_messages
)
SELECT topic, partition_no, lag(log_offset) OVER log + 1 AS first_lost, log_offset - 1 AS last_lost,
    last_lost - first_lost + 1 AS lost_count, make_timestamp(epoch_us(lag(appended_at) OVER log)) AS before_at,
    make_timestamp(epoch_us(appended_at)) AS after_at
FROM messages
WINDOW log AS (PARTITION BY topic, partition_no ORDER BY log_offset, message_id)
QUALIFY lost_count > 0
