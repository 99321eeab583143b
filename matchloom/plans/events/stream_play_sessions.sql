SELECT player, min(event_time) AS first_time, max(event_time) AS last_time, count(*) AS event_count,
       avg(metric) FILTER (isfinite(metric)) AS average_metric
FROM (
    SELECT *, count(*) FILTER (event_time > previous + INTERVAL 60 MINUTES)
                  OVER (PARTITION BY player ORDER BY event_time) AS sitting
    FROM (
        SELECT *, lag(event_time) OVER (PARTITION BY player ORDER BY event_time) AS previous
        FROM player_events
        WHERE player IS NOT NULL AND event_time IS NOT NULL
    )
)
GROUP BY player, sitting
