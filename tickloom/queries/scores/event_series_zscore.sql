WITH ticks AS (
    SELECT event_type AS symbol, value AS price, epoch_us(ts) AS us
    FROM events WHERE event_type IS NOT NULL AND ts IS NOT NULL AND isfinite(value)
),
window_ticks AS (
    SELECT *, hours * 3600000000 AS span, us - us % span + span AS end_us
    FROM ticks, (VALUES ('1h', 1), ('3h', 3), ('6h', 6), ('12h', 12), ('1d', 24)) AS rung(label, hours)
),
@stats_of_windows,
hour_prices AS (SELECT symbol, us - us % 3600000000 AS end_us, avg(price) AS price FROM ticks GROUP BY ALL)
SELECT symbol, label AS window_label, make_timestamp(end_us) AS window_end, price, avg_price, std_price,
    (price - avg_price) / nullif(std_price, 0) AS zscore_price
FROM stats_of_windows JOIN hour_prices USING (symbol, end_us)
