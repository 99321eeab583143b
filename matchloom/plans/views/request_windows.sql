-- The months that each request with an account covers.
-- uses: resolved
SELECT log_offset, user_id, account AS puuid, region,
       epoch(month)::BIGINT AS start_ts, epoch(month + INTERVAL 1 MONTH)::BIGINT - 1 AS end_ts
FROM (SELECT *, unnest(generate_series(TIMESTAMP '2024-07-01', requested_at, INTERVAL 1 MONTH)) AS month FROM resolved)
WHERE account IS NOT NULL AND (month > TIMESTAMP '2024-07-01' OR requested_at < TIMESTAMP '2024-08-01')
