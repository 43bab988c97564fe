WITH @checked_tick_messages
SELECT message_id, partition_no, log_offset, reason, coalesce(octet_length(payload), 0)::INT AS payload_bytes
FROM checked_tick_messages WHERE reason IS NOT NULL
