-- uses: answered_calls, participants, patterns
WITH called AS (
    SELECT match_id, last(status_after ORDER BY step) AS status
    FROM answered_calls
    GROUP BY match_id
    HAVING last(present ORDER BY step)
    UNION ALL
    SELECT match_id, status FROM match_status ANTI JOIN answered_calls USING (match_id)
), rosters AS (
    SELECT match_id, puuid FROM participants WHERE regexp_full_match(match_id, (SELECT match_id_pattern FROM patterns))
), final AS (
    SELECT match_id, if(status = 'QUEUED' AND match_id IN (SELECT match_id FROM rosters), 'DOWNLOADED', status) AS status
    FROM called
    UNION
    SELECT match_id, 'DOWNLOADED' FROM rosters ANTI JOIN called USING (match_id)
)
SELECT 'match_status' AS table_name, coalesce(f.match_id, given.match_id) AS match_id, '' AS puuid,
       CASE WHEN given.match_id IS NULL THEN 'insert' WHEN f.match_id IS NULL THEN 'delete' ELSE 'update' END AS action,
       f.status
FROM final f FULL JOIN match_status given ON f.match_id = given.match_id
WHERE f.match_id IS NULL OR given.match_id IS NULL OR f.status IS DISTINCT FROM given.status
UNION
SELECT 'player', '', puuid, 'insert', NULL FROM rosters ANTI JOIN players USING (puuid)
UNION
SELECT 'player_match', match_id, puuid, 'insert', NULL FROM rosters ANTI JOIN player_match USING (match_id, puuid)
