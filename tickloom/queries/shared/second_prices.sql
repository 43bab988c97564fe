-- Reads "ticks".
SELECT symbol, us - us % 1000000 AS second_us, count(*) AS tick_count, favg(price) AS price FROM ticks GROUP BY ALL
