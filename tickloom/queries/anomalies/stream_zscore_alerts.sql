WITH @zscore_payloads, @routed_entries,
breaches AS (
    SELECT symbol, us, count(DISTINCT label)::INT AS window_count, max(abs(zscore_price)) AS peak_abs_zscore
    FROM routed_entries WHERE is_kept AND isfinite(zscore_price) AND abs(zscore_price) >= 3
    GROUP BY ALL
)
SELECT symbol, make_timestamp(us) AS alerted_at, window_count, peak_abs_zscore
FROM breaches b
WHERE us + 10000000 <= (SELECT max(us) FROM zscore_payloads WHERE is_kept)
    AND NOT EXISTS (FROM breaches earlier WHERE earlier.symbol = b.symbol AND b.us - earlier.us BETWEEN 1 AND 300000000)
