WITH @current_documents, @rungs,
linked AS (
    SELECT *, coalesce(us - lag(us) OVER series = span AND sign(z) = sign(lag(z) OVER series), false) AS goes_on
    FROM current_documents JOIN rungs ON label = window_label
    WHERE abs(z) >= 2
    WINDOW series AS (PARTITION BY symbol, label ORDER BY us)
),
numbered AS (
    SELECT *, count(*) FILTER (NOT goes_on) OVER (PARTITION BY symbol, label ORDER BY us) AS episode
    FROM linked
)
SELECT symbol, window_label, make_timestamp(min(us)) AS started_at, make_timestamp(max(us)) AS ended_at,
    count(*) AS score_count, CASE WHEN min(z) > 0 THEN 'up' ELSE 'down' END AS direction,
    arg_max(z, abs(z)) AS peak_zscore
FROM numbered GROUP BY symbol, window_label, episode
