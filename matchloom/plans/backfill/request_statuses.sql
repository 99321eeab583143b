-- uses: resolved
SELECT log_offset, user_id, account AS puuid,
       CASE WHEN supplied IS NOT NULL THEN 'supplied' WHEN found IS NOT NULL THEN 'lookup' END AS resolved_by,
       if(account IS NULL, 'FAILED', 'PROCESSING') AS status,
       if(account IS NULL, 'NOT_FOUND', NULL) AS failure_reason
FROM resolved
