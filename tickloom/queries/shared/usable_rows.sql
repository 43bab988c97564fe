SELECT tick_id, symbol, price, epoch_us(event_time) AS us, epoch_us(arrived_at) AS arrived_us
FROM price_ticks
WHERE symbol IS NOT NULL AND event_time IS NOT NULL AND isfinite(price)
