WITH archive AS (
    SELECT DISTINCT tick_id, symbol, price, epoch_us(event_time) AS us, epoch_us(arrived_at) AS arrived_us,
        coalesce(us, arrived_us) < epoch_us(TIMESTAMP '2026-03-17') AS has_expired
    FROM price_ticks
)
SELECT tick_id, 'raw' AS tier, symbol, make_timestamp(us) AS event_time, make_timestamp(arrived_us) AS arrived_at,
    1::BIGINT AS tick_count, price, NULL::DOUBLE AS std_price
FROM archive WHERE has_expired IS NOT TRUE
UNION ALL
SELECT min(tick_id), 'summary', symbol, make_timestamp(us // 30000000 * 30000000) AS start, make_timestamp(max(arrived_us)),
    count(*), avg(price), stddev_samp(price) * (min(price) < max(price))::INT
FROM archive WHERE has_expired AND symbol IS NOT NULL AND us IS NOT NULL AND isfinite(price)
GROUP BY symbol, start
