SELECT region, window_start, count(*) AS attempts, count(*) FILTER (http_status = 429) AS throttled,
       count(*) FILTER (http_status IS NULL OR http_status = 408 OR http_status >= 500) AS errors,
       avg(duration_ms) AS mean_duration_ms
FROM (
    SELECT *, epoch(time_bucket(INTERVAL 15 MINUTES, sent_at))::BIGINT - unnest([0, 900, 1800, 2700]) AS window_start
    FROM (SELECT DISTINCT * FROM fetch_attempts)
)
GROUP BY ALL
