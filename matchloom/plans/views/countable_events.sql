-- The player events that enter an average.
SELECT *, strftime(event_time, '%Y-%m') AS month
FROM player_events
WHERE COLUMNS(*) IS NOT NULL AND isfinite(metric)
