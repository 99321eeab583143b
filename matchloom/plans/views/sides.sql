-- The two sides of each paired match, with their totals.
-- uses: participants, objectives
SELECT totals.*,
       coalesce(buildings, 0) AS buildings, coalesce(dragons, 0) AS dragons,
       coalesce(void_monsters, 0) AS void_monsters, coalesce(opened_lanes, 0) AS opened_lanes
FROM (
    SELECT match_id, teamId, month, season, won, if(teamId = 100, team100Id, team200Id) AS club_id,
           sum(kills)::BIGINT AS kills, sum(deaths)::BIGINT AS deaths, sum(assists)::BIGINT AS assists,
           sum(damageDealt)::BIGINT AS damage_dealt, sum(goldEarned)::BIGINT AS gold,
           sum(visionScore)::BIGINT AS vision_score, avg(level) AS mean_level, sum(legendaryItems) AS legendary_items,
           sum(damageDealtToBuildings) AS building_damage, sum(damageDealtToEliteMonsters) AS elite_damage
    FROM participants
    GROUP BY ALL
) totals
LEFT JOIN (
    SELECT match_id, teamId,
           count(*) FILTER (kind = 'BUILDING') AS buildings, count(*) FILTER (kind = 'DRAGON') AS dragons,
           count(*) FILTER (kind = 'VOID') AS void_monsters,
           count(DISTINCT lane) FILTER (kind = 'BUILDING') AS opened_lanes
    FROM objectives
    GROUP BY ALL
) USING (match_id, teamId)
