-- uses: participants, patterns
WITH rosters AS (
    SELECT match_id, puuid FROM participants WHERE regexp_full_match(match_id, (SELECT match_id_pattern FROM patterns))
), matches AS (
    SELECT match_id, status,
           if(status = 'QUEUED' AND match_id IN (SELECT match_id FROM rosters), 'updated', 'unchanged') AS outcome
    FROM match_status
    UNION
    SELECT match_id, NULL, 'inserted' FROM rosters ANTI JOIN match_status USING (match_id)
), all_links AS (
    SELECT match_id, puuid, false AS is_new FROM player_match
    UNION ALL
    SELECT match_id, puuid, true FROM rosters ANTI JOIN player_match USING (match_id, puuid)
)
SELECT match_id, if(outcome = 'unchanged', status, 'DOWNLOADED') AS status, outcome, count(l.puuid) AS links,
       count(*) FILTER (is_new) AS new_links, count(l.puuid) - count(p.puuid) AS new_players
FROM matches LEFT JOIN all_links l USING (match_id) LEFT JOIN players p USING (puuid)
GROUP BY ALL
