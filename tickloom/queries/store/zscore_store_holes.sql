WITH @rungs, @current_documents,
ends AS (
    SELECT symbol, window_label, span, us, lag(us) OVER (PARTITION BY symbol, window_label ORDER BY us) AS before_us
    FROM current_documents JOIN rungs ON label = window_label
    WHERE us % span = 0
)
SELECT symbol, window_label, make_timestamp(before_us + span) AS first_missing,
    make_timestamp(us - span) AS last_missing, (us - before_us) // span - 1 AS missing_count
FROM ends WHERE us - before_us > span
