-- uses: countable_events
SELECT log_offset, player, team_position, champion, month,
       count(*) OVER so_far AS event_count, avg(metric) OVER so_far AS average_metric
FROM countable_events
WINDOW so_far AS (PARTITION BY player, team_position, champion, month ORDER BY log_offset)
