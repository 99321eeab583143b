-- uses: countable_events
SELECT player, team_position, champion, month, concat_ws(':', player, team_position, champion, month) AS record_key,
       count(*) AS event_count, avg(metric) AS average_metric, if(month = '2025-03', 'live', 'history') AS route
FROM countable_events
GROUP BY ALL
