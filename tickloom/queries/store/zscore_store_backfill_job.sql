WITH @usable_rows, ticks AS (FROM usable_rows), @window_zscores
SELECT end_text AS score_time, symbol, label AS window_label, zscore_price
FROM window_zscores z
WHERE NOT EXISTS (FROM zscore_documents d
    WHERE d.score_time = end_text AND d.symbol = z.symbol AND d.window_label = label)
