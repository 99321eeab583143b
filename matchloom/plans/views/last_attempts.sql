-- Each task's last attempt, with what follows from it.
SELECT *, retryable AND attempt_no < 4 AS retry,
       CASE WHEN http_status BETWEEN 200 AND 299 OR retry THEN NULL
            WHEN http_status = 404 THEN 'NOT_FOUND'
            WHEN http_status IS NULL THEN 'NETWORK_ERROR'
            WHEN http_status = 408 THEN 'TIMEOUT'
            WHEN retryable THEN 'RETRIES_EXCEEDED'
            ELSE 'UNKNOWN_ERROR' END AS failure_reason
FROM (
    SELECT *, count(*) OVER (PARTITION BY task_id) AS attempts,
           coalesce(http_status IS NULL OR http_status = 408 OR http_status >= 500
                    OR (http_status = 429 AND regexp_full_match(retry_after, '[+-]?[0-9]{1,18}')), false) AS retryable
    FROM (SELECT DISTINCT * FROM fetch_attempts)
    QUALIFY attempt_no = max(attempt_no) OVER (PARTITION BY task_id)
)
