-- uses: paired, objectives, patterns
SELECT match_id,
       CASE WHEN regexp_full_match(match_id, (SELECT match_id_pattern FROM patterns))
            THEN split_part(match_id, '_', 1) END AS server,
       gameStart AS game_start, month, durationS AS duration_s, queueId AS queue_id, winningTeam AS winning_team,
       list_sum([p.kills FOR p IN participants])::BIGINT AS kills,
       list_sum([p.goldEarned FOR p IN participants])::BIGINT AS gold,
       list_sum([p.damageDealt FOR p IN participants])::BIGINT AS damage_dealt,
       coalesce(buildings, 0) AS buildings, coalesce(elite_monsters, 0) AS elite_monsters, first_objective_s
FROM paired
LEFT JOIN (
    SELECT match_id, count(*) FILTER (kind = 'BUILDING') AS buildings,
           count(*) FILTER (kind != 'BUILDING') AS elite_monsters, min(t) AS first_objective_s
    FROM objectives
    GROUP BY ALL
) USING (match_id)
