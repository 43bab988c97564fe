WITH @distinct_ticks,
ticks AS (SELECT *, make_timestamp(us)::DATE AS event_date FROM distinct_ticks WHERE price > 0),
peaked AS (SELECT *, max(price) OVER (PARTITION BY symbol, event_date ORDER BY us, tick_id) AS peak FROM ticks)
SELECT symbol, event_date, 1 - price / peak AS max_drawdown,
    make_timestamp(min(us) OVER (PARTITION BY symbol, event_date, peak)) AS peak_at, peak AS peak_price,
    make_timestamp(us) AS trough_at, price AS trough_price
FROM peaked
QUALIFY row_number() OVER (PARTITION BY symbol, event_date ORDER BY max_drawdown DESC, us, tick_id) = 1
