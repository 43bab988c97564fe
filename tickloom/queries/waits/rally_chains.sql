WITH RECURSIVE @distinct_ticks, ticks AS (FROM distinct_ticks), @tick_waits,
chains AS (
    SELECT tick_id, symbol, us, 0::BIGINT AS hops, tick_id AS end_tick_id, price AS end_price, us AS end_us
    FROM tick_waits WHERE higher_id IS NULL
    UNION ALL
    SELECT t.tick_id, t.symbol, t.us, hops + 1, end_tick_id, end_price, end_us
    FROM chains JOIN tick_waits t ON t.higher_id = chains.tick_id
)
SELECT tick_id, symbol, hops, end_tick_id, end_price, (end_us - us) / 1e6 AS rally_seconds FROM chains
