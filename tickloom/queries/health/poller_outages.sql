WITH numbered AS (
    SELECT poller_id, response_id, epoch_us(requested_at) AS us, coalesce(http_status >= 400, true) AS failed,
        count_if(NOT failed) OVER (PARTITION BY poller_id ORDER BY us, response_id) AS successes_so_far
    FROM poll_responses
)
SELECT poller_id, first(response_id ORDER BY us, response_id) AS first_response_id,
    make_timestamp(min(us)) AS started_at, make_timestamp(max(us)) AS ended_at, count(*) AS failed_count,
    (max(us) - min(us)) / 1e6 / (count(*) - 1) AS retry_seconds
FROM numbered WHERE failed
GROUP BY poller_id, successes_so_far HAVING count(*) >= 2
