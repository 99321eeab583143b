SELECT task_id, match_id, data_type, user_id, puuid,
       epoch(date_trunc('second', sent_at))::BIGINT AS obtained_at, body AS payload
FROM queue_tasks
JOIN (FROM fetch_attempts QUALIFY row_number() OVER (PARTITION BY task_id ORDER BY attempt_no DESC) = 1) USING (task_id)
WHERE queue_name = 'match' AND user_id || puuid || match_id || data_type IS NOT NULL
  AND http_status BETWEEN 200 AND 299 AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END
