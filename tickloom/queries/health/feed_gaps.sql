WITH @usable_rows,
steps AS (SELECT symbol, us, lag(us) OVER (PARTITION BY symbol ORDER BY us) AS before_us FROM usable_rows)
SELECT symbol, make_timestamp(before_us) AS gap_start, make_timestamp(us) AS gap_end,
    (us - before_us) / 1e6 AS gap_seconds,
    us // 30000000 - before_us // 30000000 - 1 AS empty_windows
FROM steps WHERE us - before_us > 30000000
