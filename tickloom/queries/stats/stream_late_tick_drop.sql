WITH @topic_ticks, ticks AS (FROM topic_ticks), @marked_ticks, @rungs,
judged AS (
    SELECT symbol, label, us - us % span + span AS end_us,
        CASE WHEN mark IS NULL OR mark < end_us + 10000000 THEN price END AS kept
    FROM marked_ticks, rungs
)
SELECT symbol, label AS window_label, make_timestamp(end_us) AS window_end, count(kept) AS tick_count,
    favg(kept) AS avg_price,
    CASE WHEN min(kept) < max(kept) THEN stddev_samp(kept) WHEN count(kept) > 1 THEN 0 END AS std_price,
    count(*) - count(kept) AS dropped_count, end_us + 10000000 <= (SELECT max(us) FROM ticks) AS is_closed
FROM judged GROUP BY symbol, label, end_us
