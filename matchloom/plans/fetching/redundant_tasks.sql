-- uses: usable, patterns
SELECT task_id, user_id, match_id, data_type, if(log_offset IS NULL, 'queued', 'downloaded') AS reason, log_offset,
       CASE WHEN log_offset IS NULL THEN min(task_id) OVER (PARTITION BY user_id, match_id, data_type) END
           AS kept_task_id
FROM queue_tasks
LEFT JOIN (SELECT user_id, match_id, data_type, min(log_offset) AS log_offset FROM usable GROUP BY ALL)
    USING (user_id, match_id, data_type)
WHERE taken_at IS NULL AND queue_name = 'match' AND region IN ('europe', 'asia', 'americas', 'sea', 'esports')
  AND data_type IN ('POSTMATCH', 'BYTIME') AND puuid != ''
  AND regexp_full_match(user_id, (SELECT uuid_pattern FROM patterns))
  AND regexp_full_match(match_id, (SELECT match_id_pattern FROM patterns))
QUALIFY kept_task_id IS DISTINCT FROM task_id
