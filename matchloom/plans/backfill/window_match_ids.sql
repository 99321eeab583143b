-- uses: ranked
SELECT task_id, r.match_id, user_id, puuid, min(game_start) AS game_start
FROM queue_tasks JOIN ranked r USING (puuid)
WHERE queue_name = 'matchIds' AND game_start BETWEEN start_ts AND end_ts
GROUP BY ALL
