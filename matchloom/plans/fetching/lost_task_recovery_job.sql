-- uses: screened_tasks, usable
SELECT *, (SELECT max(task_id) FROM queue_tasks) + row_number() OVER (ORDER BY source_task_id) AS task_id
FROM (
    SELECT user_id, match_id, data_type, max(task_id) AS source_task_id, arg_max(region, task_id) AS region,
           arg_max(puuid, task_id) AS puuid
    FROM screened_tasks ANTI JOIN usable USING (user_id, match_id, data_type)
    WHERE queue_name = 'match' AND data_type IN ('POSTMATCH', 'BYTIME') AND region != 'esports' AND reason IS NULL
    GROUP BY ALL
    HAVING count(*) FILTER (
        taken_at <= TIMESTAMP '2025-03-14 23:00:00' AND task_id NOT IN (SELECT task_id FROM fetch_attempts)
    ) = count(*)
)
