WITH @stats_documents, @zscore_payloads,
lags AS (
    SELECT 'stats_messages' AS topic, us, arrived_us - us AS lag FROM stats_documents WHERE is_kept
    UNION ALL
    SELECT 'zscore_messages', us, arrived_us - us FROM zscore_payloads WHERE is_kept
)
SELECT topic, make_timestamp(us - us % 900000000 + 900000000) AS window_end, count(*) AS message_count,
    count(*) FILTER (lag < 10000000) AS premature_count, max(lag) / 1e6 AS max_seconds,
    median(lag / 1e6) AS median_seconds, list_sort(list(lag))[(count(*) * 95 + 99) // 100] / 1e6 AS p95_seconds
FROM lags
GROUP BY ALL
