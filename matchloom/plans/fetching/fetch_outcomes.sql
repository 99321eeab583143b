-- uses: last_attempts
SELECT task_id, attempts, http_status AS last_status, retry, failure_reason FROM last_attempts
