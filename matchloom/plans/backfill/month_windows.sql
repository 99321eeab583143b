-- uses: site_users
SELECT puuid, strftime(first_day, '%Y-%m') AS month, user_id,
       epoch(first_day)::BIGINT AS start_ts, epoch(first_day + INTERVAL 1 MONTH)::BIGINT - 1 AS end_ts
FROM (
    SELECT *, unnest(generate_series(TIMESTAMP '2024-08-01', TIMESTAMP '2025-03-15', INTERVAL 1 MONTH)) AS first_day
    FROM site_users
)
