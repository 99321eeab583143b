SELECT region, strftime(sent_at, '%Y-%m-%d') AS day, count(*) AS attempts,
       count(*) FILTER (http_status = 429) AS throttled,
       coalesce(sum(wait_s) FILTER (limit_type = 'application'), 0)::BIGINT AS application_wait_s,
       coalesce(sum(wait_s) FILTER (limit_type = 'method'), 0)::BIGINT AS method_wait_s,
       max(recent) AS peak_load
FROM (
    SELECT *,
           CASE WHEN http_status = 429 AND regexp_full_match(retry_after, '[0-9]{1,9}') THEN retry_after::BIGINT END
               AS wait_s,
           count(*) OVER (PARTITION BY region ORDER BY epoch_us(sent_at) RANGE 119999999 PRECEDING) AS recent
    FROM (SELECT DISTINCT * FROM fetch_attempts)
)
GROUP BY ALL
