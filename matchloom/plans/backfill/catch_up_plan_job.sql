-- uses: site_users, regions, screened_tasks, last_attempts
WITH due AS (
    SELECT puuid, user_id, region, epoch(month)::BIGINT AS low, epoch(month + INTERVAL 1 MONTH)::BIGINT - 1 AS high
    FROM (
        SELECT *, unnest(generate_series(TIMESTAMP '2024-08-01', TIMESTAMP '2025-03-01', INTERVAL 1 MONTH)) AS month
        FROM site_users JOIN regions USING (server)
    )
), covered AS (
    SELECT puuid, region, start_ts AS first_s,
           if(taken_at IS NULL, end_ts, least(end_ts, epoch(date_trunc('second', sent_at))::BIGINT)) AS last_s
    FROM screened_tasks LEFT JOIN (SELECT task_id, sent_at, http_status FROM last_attempts) USING (task_id)
    WHERE queue_name = 'matchIds' AND reason IS NULL AND (taken_at IS NULL OR http_status BETWEEN 200 AND 299)
      AND first_s <= last_s
), starts AS (
    -- A stretch can only begin with its month or just after a window.
    SELECT *, low AS start_ts FROM due
    UNION
    SELECT due.*, least(last_s, high) + 1
    FROM due JOIN covered USING (puuid, region)
    WHERE last_s >= low AND last_s < high
)
SELECT s.puuid, start_ts, least(high, min(first_s) FILTER (first_s > start_ts) - 1) AS end_ts, user_id,
       s.region || '-matchIds' AS queue
FROM starts s LEFT JOIN covered c ON c.puuid = s.puuid AND c.region = s.region
GROUP BY s.puuid, start_ts, high, user_id, s.region
HAVING count(*) FILTER (start_ts BETWEEN first_s AND last_s) = 0
