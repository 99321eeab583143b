-- uses: retries
SELECT task_id, region, queue_name, kind, due_at,
       row_number() OVER (
           PARTITION BY region
           ORDER BY kind DESC, due_at, if(kind = 'retry', task_id, NULL),
                    list_position(['riotId', 'matchIds', 'match'], queue_name), pushed_at DESC, task_id DESC) AS place
FROM (
    SELECT task_id, t.region, queue_name, pushed_at, if(taken_at IS NULL, 'new', 'retry') AS kind,
           if(taken_at IS NULL, NULL, due_at) AS due_at
    FROM queue_tasks t LEFT JOIN retries USING (task_id)
    WHERE t.region IN ('europe', 'asia', 'americas', 'sea') AND queue_name IN ('riotId', 'matchIds', 'match')
      AND (taken_at IS NULL OR next_attempt IS NOT NULL)
)
