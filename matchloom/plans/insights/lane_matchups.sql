-- uses: participants
WITH laners AS (
    SELECT match_id, teamId, position, championId, won, gold[slot] AS own_gold
    FROM participants
    JOIN (
        SELECT match_id, arg_max(gold, t) FILTER (t <= 600) AS gold
        FROM (SELECT match_id, unnest(frames, max_depth := 2) FROM paired)
        GROUP BY ALL
    ) USING (match_id)
    WHERE decided AND has_position AND durationS >= 600
    QUALIFY count(*) OVER (PARTITION BY match_id, teamId, position) = 1
)
SELECT position AS team_position, a.championId AS champion_id, b.championId AS opponent_id, count(*) AS duels,
       count(*) FILTER (a.won) AS wins, avg(a.own_gold - b.own_gold) AS gold_lead
FROM laners a JOIN laners b USING (match_id, position)
WHERE a.teamId != b.teamId
GROUP BY ALL
