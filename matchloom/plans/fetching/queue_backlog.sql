WITH tasks AS (
    SELECT region || '-' || queue_name AS queue, pushed_at::DATE AS pushed_on, taken_at::DATE AS taken_on,
           trunc((epoch_us(taken_at) - epoch_us(pushed_at)) / 1e6) AS wait_s
    FROM queue_tasks
    WHERE region IN ('europe', 'asia', 'americas', 'sea', 'esports') AND queue_name IN ('riotId', 'matchIds', 'match')
)
SELECT queue, today::VARCHAR AS day,
       count(*) FILTER (pushed_on = today) AS pushed, count(*) FILTER (taken_on = today) AS taken,
       avg(wait_s) FILTER (taken_on = today) AS mean_wait_s,
       count(*) FILTER (pushed_on <= today) - count(*) FILTER (taken_on <= today) AS backlog
FROM (SELECT DISTINCT queue, unnest([pushed_on, taken_on]) AS today FROM tasks) JOIN tasks USING (queue)
WHERE today IS NOT NULL
GROUP BY ALL
