WITH @distinct_ticks, ticks AS (FROM distinct_ticks), @tick_waits,
observed AS (FROM tick_waits QUALIFY us + 20000000 <= max(us) OVER (PARTITION BY symbol)),
sides AS (
    SELECT symbol, 'higher' AS side, higher AS wait FROM observed
    UNION ALL
    SELECT symbol, 'lower', lower FROM observed
)
SELECT symbol, side, seconds::INT AS wait_seconds, count(*) AS observed_count,
    count(*) FILTER (wait <= seconds * 1000000) AS changed_count, 1 - changed_count / observed_count AS share_waiting
FROM sides, generate_series(1, 20) AS steps(seconds)
GROUP BY symbol, side, seconds
