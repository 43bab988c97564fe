WITH @usable_rows,
minutes AS (SELECT symbol, us // 60000000 AS slot, avg(price) AS price FROM usable_rows WHERE price > 0 GROUP BY ALL),
changes AS (
    SELECT m.symbol, m.slot, ln(m.price / earlier.price) AS change
    FROM minutes m JOIN minutes earlier ON earlier.symbol = m.symbol AND earlier.slot = m.slot - 1
)
SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS shared_minutes, corr(a.change, b.change) AS correlation
FROM changes a JOIN changes b ON a.slot = b.slot AND a.symbol < b.symbol
GROUP BY ALL
HAVING count(*) >= 30 AND stddev_samp(a.change) > 1e-9 AND stddev_samp(b.change) > 1e-9 AND correlation >= 0.5
