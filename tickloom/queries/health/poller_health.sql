WITH requests AS (
    SELECT poller_id, http_status, epoch_us(requested_at) AS us,
        CASE WHEN http_status < 400 THEN (epoch_us(received_at) - us) / 1000 END AS response_ms
    FROM poll_responses
)
SELECT poller_id, make_timestamp(us - us % 300000000 + 300000000) AS window_end, count(*) AS request_count,
    count(*) - count(response_ms) AS failed_count, count(*) FILTER (http_status = 429) AS throttled_count,
    avg(response_ms) AS avg_response_ms, max(response_ms) AS max_response_ms
FROM requests GROUP BY ALL
