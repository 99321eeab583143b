-- uses: regions
WITH judged AS (
    SELECT *,
           CASE WHEN server NOT IN (SELECT server FROM regions) THEN 'bad_server'
                WHEN status NOT IN ('PROCESSING', 'COMPLETED', 'FAILED') THEN 'bad_status'
                WHEN failure_reason NOT IN (
                    'NOT_FOUND', 'RETRIES_EXCEEDED', 'NETWORK_ERROR', 'TIMEOUT', 'UNKNOWN_ERROR')
                    THEN 'bad_reason'
                ELSE 'published' END AS outcome
    FROM download_statuses
)
SELECT log_offset, outcome, user_id AS record_key, '0000000004' AS header_hex, riot_id, status,
       if(epoch_time BETWEEN 0 AND 99999999999, epoch_time * 1000, epoch_time) AS timestamp_ms, puuid, failure_reason
FROM judged
WHERE outcome = 'published'
UNION ALL BY NAME
SELECT log_offset, outcome FROM judged WHERE outcome != 'published'
