WITH updates AS (
    SELECT p.*,
           (SELECT min(e.log_offset) FROM download_statuses e
            WHERE e.user_id = p.user_id AND e.riot_id = p.riot_id AND e.log_offset > p.log_offset
              AND e.status IN ('COMPLETED', 'FAILED')) AS end_offset
    FROM download_statuses p
    WHERE status = 'PROCESSING'
), runs AS (
    SELECT min(log_offset) AS start_offset, user_id, riot_id, count(*) AS updates, end_offset,
           arg_min(logged_at, log_offset) AS opened_at
    FROM updates
    GROUP BY ALL
)
SELECT runs.* EXCLUDE (opened_at), coalesce(status, 'OPEN') AS outcome, failure_reason,
       epoch_ms(date_trunc('millisecond', logged_at)) - epoch_ms(date_trunc('millisecond', opened_at)) AS duration_ms
FROM runs LEFT JOIN download_statuses ON log_offset = end_offset
