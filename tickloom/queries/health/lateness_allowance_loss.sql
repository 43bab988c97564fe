WITH @distinct_ticks, ticks AS (FROM distinct_ticks), @marked_ticks, @rungs,
choices AS (SELECT *, unnest([0, 5, 10, 30, 60, 300]) AS allowance_seconds FROM rungs),
windows AS (
    SELECT label, allowance_seconds, count(*) AS tick_count,
        count(*) FILTER (us - us % span + span + allowance_seconds * 1000000 <= mark) AS lost
    FROM marked_ticks, choices GROUP BY label, allowance_seconds, symbol, us // span
)
SELECT label AS window_label, allowance_seconds, coalesce(sum(lost), 0)::BIGINT AS lost_ticks,
    count(*) FILTER (lost > 0) AS damaged_windows, count(*) FILTER (lost = tick_count) AS emptied_windows
FROM choices LEFT JOIN windows USING (label, allowance_seconds) GROUP BY ALL
