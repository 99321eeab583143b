-- uses: resolved, request_windows, ranked
WITH RECURSIVE arrivals AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY moment, closes, log_offset) AS step
    FROM (
        SELECT user_id, requested_at AS moment, false AS closes, log_offset, account FROM resolved
        UNION ALL
        SELECT user_id, logged_at, true, log_offset, NULL FROM download_statuses WHERE status IN ('COMPLETED', 'FAILED')
    )
), steps AS (
    -- `found` is the request whose download an arrival finds open, and `leaves` the one that is open after it.
    SELECT *, NULL::BIGINT AS found, if(account IS NULL, NULL, log_offset) AS leaves FROM arrivals WHERE step = 1
    UNION ALL
    SELECT a.*, s.leaves, if(a.closes, NULL, coalesce(s.leaves, if(a.account IS NULL, NULL, a.log_offset)))
    FROM steps s JOIN arrivals a ON a.user_id = s.user_id AND a.step = s.step + 1
), wanted AS (
    SELECT log_offset, 2 * count(DISTINCT match_id) AS n_tasks
    FROM request_windows JOIN ranked USING (puuid) ANTI JOIN match_status USING (match_id)
    WHERE game_start BETWEEN start_ts AND end_ts
    GROUP BY ALL
)
SELECT r.log_offset, r.user_id,
       CASE WHEN r.found IS NOT NULL THEN 'blocked' WHEN r.account IS NULL THEN 'not_found' ELSE 'planned' END
           AS outcome,
       r.found AS blocked_by, ending.log_offset AS closed_by, if(outcome = 'planned', coalesce(n_tasks, 0), 0) AS tasks
FROM steps r
LEFT JOIN steps ending ON ending.closes AND ending.found = r.log_offset
LEFT JOIN wanted ON wanted.log_offset = r.log_offset
WHERE NOT r.closes
