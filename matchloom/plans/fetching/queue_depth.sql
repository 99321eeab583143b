SELECT region || '-' || queue_name AS queue, count(task_id) AS pending
FROM (
    SELECT region, unnest(['riotId', 'matchIds', 'match']) AS queue_name
    FROM (SELECT unnest(['europe', 'asia', 'americas', 'sea', 'esports']) AS region)
)
LEFT JOIN (FROM queue_tasks WHERE taken_at IS NULL) USING (region, queue_name)
GROUP BY ALL
