WITH @checked_responses,
ticks AS (SELECT symbol, price, epoch_us(received_at) AS us FROM checked_responses WHERE reason IS NULL),
@window_zscores
SELECT end_text AS "timestamp", symbol, label AS "window", zscore_price
FROM window_zscores WHERE end_us + 10000000 <= (SELECT max(us) FROM ticks)
