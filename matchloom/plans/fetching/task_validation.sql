-- uses: screened_tasks
SELECT task_id, origin, reason FROM screened_tasks WHERE reason IS NOT NULL
