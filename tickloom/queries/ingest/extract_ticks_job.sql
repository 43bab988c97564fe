-- All columns but value, whose spelling is free.
WITH @checked_responses
SELECT response_id, symbol, price, make_timestamp(epoch_us(received_at)) AS "timestamp"
FROM checked_responses WHERE reason IS NULL
