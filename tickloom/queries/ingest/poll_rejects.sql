WITH @checked_responses
SELECT response_id, poller_id, requested_symbol, make_timestamp(epoch_us(received_at)) AS received_at, reason
FROM checked_responses WHERE reason IS NOT NULL
