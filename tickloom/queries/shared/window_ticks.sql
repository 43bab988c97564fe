-- Reads "ticks".
WITH @rungs
SELECT *, us - us % span + span AS end_us FROM ticks, rungs
