-- uses: request_windows, patterns
SELECT 'planner' AS origin, log_offset AS source_id, start_ts, end_ts, region || '-matchIds' AS queue, user_id, puuid
FROM request_windows
UNION ALL
SELECT origin, task_id, start_ts, end_ts, region || '-matchIds', user_id, puuid
FROM queue_tasks
WHERE origin = 'manual' AND queue_name = 'matchIds' AND region IN ('europe', 'asia', 'americas', 'sea', 'esports')
  AND regexp_full_match(user_id, (SELECT uuid_pattern FROM patterns)) AND puuid != '' AND start_ts >= 0 AND end_ts >= 0
