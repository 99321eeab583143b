-- uses: usable
SELECT user_id, count(*) AS expected, count(arrived) AS received,
       if(received = expected, 'COMPLETED', 'PROCESSING') AS status
FROM (SELECT DISTINCT user_id, match_id, data_type FROM queue_tasks WHERE queue_name = 'match')
LEFT JOIN (SELECT DISTINCT user_id, match_id, data_type, true AS arrived FROM usable)
    USING (user_id, match_id, data_type)
WHERE user_id || match_id || data_type IS NOT NULL
GROUP BY user_id
