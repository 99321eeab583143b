-- The tasks that should be retried, and when.
-- uses: last_attempts
SELECT task_id, region, attempt_no + 1 AS next_attempt,
       CASE WHEN http_status IS DISTINCT FROM 429 THEN [1, 2, 4][attempt_no]
            WHEN limit_type IN ('application', 'method') THEN greatest(retry_after::BIGINT, 0)
            ELSE 0 END AS wait_s,
       (epoch_us(sent_at) + 1000::BIGINT * coalesce(duration_ms, 0) + 999999) // 1000000 + wait_s AS due_at
FROM last_attempts
WHERE retry
