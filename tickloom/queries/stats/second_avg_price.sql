WITH @usable_rows, ticks AS (FROM usable_rows), @second_prices
SELECT symbol, make_timestamp(second_us) AS second_start, tick_count, price FROM second_prices
