-- uses: usable
SELECT task_id, count(obtained_at) AS deliveries, min(obtained_at - start_s) AS delay_s, deliveries = 0 AS overdue
FROM (SELECT *, epoch(date_trunc('second', pushed_at))::BIGINT AS start_s FROM queue_tasks WHERE queue_name = 'match') t
LEFT JOIN usable e
       ON e.user_id = t.user_id AND e.match_id = t.match_id AND e.data_type = t.data_type
      AND obtained_at - start_s BETWEEN 0 AND 3600
GROUP BY task_id
