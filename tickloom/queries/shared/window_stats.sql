-- Reads "ticks".
WITH @window_ticks, @stats_of_windows
FROM stats_of_windows
