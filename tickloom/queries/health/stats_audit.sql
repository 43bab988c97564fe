WITH @topic_ticks, ticks AS (FROM topic_ticks), @window_stats, @stats_documents, @rungs,
published AS (
    SELECT message_id, symbol, label, second_us AS end_us, entry
    FROM stats_documents, unnest(stats) WITH ORDINALITY AS entries(entry, place)
    JOIN rungs ON label = entry."window"
    WHERE is_kept
    QUALIFY row_number() OVER (PARTITION BY symbol, label, second_us
        ORDER BY arrived_us DESC, message_id DESC, place DESC) = 1
)
SELECT symbol, label AS window_label, make_timestamp(end_us) AS window_end,
    CASE WHEN message_id IS NULL THEN 'ticks_only' WHEN tick_count IS NULL THEN 'published_only'
        ELSE 'both' END AS presence,
    entry.avg_price AS published_avg, entry.std_price AS published_std,
    w.avg_price AS recomputed_avg, w.std_price AS recomputed_std
FROM published FULL JOIN window_stats w USING (symbol, label, end_us)
