-- uses: open_downloads
SELECT user_id, done, waiting, failed, if(is_over, if(failed > 0, 'FAILED', 'COMPLETED'), last_status) AS status,
       if(is_over, first_reason, last_reason) AS failure_reason
FROM (SELECT *, waiting = 0 AND done + failed > 0 AS is_over FROM open_downloads)
