-- Every queued task with the first queue rule that it breaks, if any.
-- uses: patterns
SELECT * EXCLUDE (is_uuid, is_match_id),
       CASE WHEN (region IN ('europe', 'asia', 'americas', 'sea', 'esports')) IS NOT TRUE THEN 'bad_region'
            WHEN (queue_name IN ('riotId', 'matchIds', 'match')) IS NOT TRUE THEN 'bad_queue'
            WHEN is_uuid IS NOT TRUE THEN 'bad_user'
            WHEN queue_name IN ('matchIds', 'match') AND coalesce(puuid, '') = '' THEN 'no_account'
            WHEN queue_name = 'matchIds' AND (coalesce(start_ts, -1) < 0 OR coalesce(end_ts, -1) < 0) THEN 'bad_window'
            WHEN queue_name = 'match' AND is_match_id IS NOT TRUE THEN 'bad_match_id'
       END AS reason
FROM (
    SELECT *, regexp_full_match(user_id, (SELECT uuid_pattern FROM patterns)) AS is_uuid,
           regexp_full_match(match_id, (SELECT match_id_pattern FROM patterns)) AS is_match_id
    FROM queue_tasks
)
