-- uses: resolved, request_windows, ranked
WITH judged AS (
    SELECT r.log_offset, account,
           CASE WHEN s.status = 'PROCESSING' THEN 'blocked' WHEN account IS NULL THEN 'not_found' ELSE 'planned' END
               AS outcome
    FROM resolved r LEFT JOIN download_statuses s ON s.user_id = r.user_id AND s.logged_at < r.requested_at
    QUALIFY row_number() OVER (PARTITION BY r.log_offset ORDER BY s.logged_at DESC, s.log_offset DESC) = 1
), matches AS (
    SELECT DISTINCT log_offset, 'planned' AS outcome, match_id, match_id IN (SELECT match_id FROM match_status) AS listed
    FROM request_windows JOIN ranked USING (puuid)
    WHERE game_start BETWEEN start_ts AND end_ts
)
SELECT log_offset, outcome, if(outcome = 'planned', account, NULL) AS puuid, count(*) FILTER (listed) AS known,
       2 * count(*) FILTER (NOT listed) AS tasks,
       coalesce(list(match_id ORDER BY match_id) FILTER (NOT listed), []) AS match_ids
FROM judged LEFT JOIN matches USING (log_offset, outcome)
GROUP BY ALL
