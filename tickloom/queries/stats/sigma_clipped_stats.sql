WITH RECURSIVE @usable_rows,
passes AS (
    SELECT symbol, us - us % 900000000 + 900000000 AS end_us, 0 AS rounds, count(*) AS total, list(price) AS kept
    FROM usable_rows GROUP BY symbol, end_us
    UNION ALL
    SELECT symbol, end_us, rounds + 1, total, remaining
    FROM (
        SELECT *, list_filter(kept, lambda price: round(abs(price - mean) / std, 6) <= 3) AS remaining
        FROM (SELECT *, list_avg(kept) AS mean, list_stddev_samp(kept) AS std FROM passes)
        WHERE list_min(kept) < list_max(kept)
    )
    WHERE len(remaining) < len(kept)
)
SELECT symbol, make_timestamp(end_us) AS window_end, rounds, len(kept) AS kept_count,
    total - len(kept) AS removed_count,
    list_avg(kept) AS avg_price,
    CASE WHEN list_min(kept) < list_max(kept) THEN list_stddev_samp(kept) WHEN len(kept) > 1 THEN 0 END AS std_price
FROM passes
QUALIFY rounds = max(rounds) OVER (PARTITION BY symbol, end_us)
