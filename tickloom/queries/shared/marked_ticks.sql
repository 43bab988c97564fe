-- Reads "ticks".
SELECT *, max(us) OVER (ORDER BY arrived_us, tick_id
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark FROM ticks
