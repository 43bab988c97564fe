WITH @distinct_ticks, ticks AS (FROM distinct_ticks), @tick_waits, @window_zscores
SELECT label AS window_label, greatest(-4, least(3, floor(round(zscore_price, 6))))::INT AS z_band,
    count(*) AS case_count,
    count(*) FILTER (higher_is_first) AS higher_first, count(*) FILTER (lower_is_first) AS lower_first,
    count(*) FILTER (NOT higher_is_first AND NOT lower_is_first) AS undecided
FROM window_zscores z JOIN tick_waits t ON t.symbol = z.symbol AND us - us % 1000000 = end_us
WHERE zscore_price IS NOT NULL
GROUP BY ALL
