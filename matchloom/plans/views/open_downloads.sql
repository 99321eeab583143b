-- Each user's latest status record, with the state of the tasks of their running download, if any.
-- uses: usable, last_attempts
WITH open_runs AS (
    SELECT user_id, arg_min(logged_at, log_offset) AS began
    FROM download_statuses s
    WHERE NOT EXISTS (
        SELECT 1 FROM download_statuses later
        WHERE later.user_id = s.user_id AND later.log_offset >= s.log_offset AND later.status != 'PROCESSING')
    GROUP BY user_id
), judged AS (
    SELECT t.user_id, task_id, coalesce(failure_reason, 'UNKNOWN_ERROR') AS reason,
           CASE WHEN json_valid(body) AND match_id IS NOT NULL AND data_type IN ('POSTMATCH', 'BYTIME') THEN body END
               AS document,
           CASE WHEN http_status BETWEEN 200 AND 299 AND (
                        queue_name IS DISTINCT FROM 'match'
                        OR json_array_length(document, if(data_type = 'BYTIME', '$.frames', '$.participants')) > 0)
                    THEN 'done'
                WHEN EXISTS (
                    SELECT 1 FROM usable u
                    WHERE u.user_id = t.user_id AND u.match_id = t.match_id AND u.data_type = t.data_type
                      AND u.obtained_at >= epoch_us(t.pushed_at) // 1000000) THEN 'done'
                WHEN attempt_no IS NULL OR retry THEN 'waiting'
                ELSE 'failed' END AS state
    FROM queue_tasks t JOIN open_runs USING (user_id) LEFT JOIN last_attempts USING (task_id)
    WHERE origin = 'planner' AND (taken_at IS NULL OR taken_at >= began)
), latest AS (
    SELECT * FROM download_statuses QUALIFY log_offset = max(log_offset) OVER (PARTITION BY user_id)
)
SELECT user_id, riot_id, server, puuid, status AS last_status, failure_reason AS last_reason,
       count(*) FILTER (state = 'done') AS done, count(*) FILTER (state = 'waiting') AS waiting,
       count(*) FILTER (state = 'failed') AS failed, arg_min(reason, task_id) FILTER (state = 'failed') AS first_reason
FROM latest LEFT JOIN judged USING (user_id)
GROUP BY ALL
