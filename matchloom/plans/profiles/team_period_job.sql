-- uses: sides
SELECT club_id, period, count(*) AS matches, avg(kills) AS total_kills, avg(vision_score) AS team_vision_score,
       avg(opened_lanes) AS opened_lanes, avg(buildings) AS building_kills, avg(dragons) AS dragon_kills,
       avg(void_monsters) AS void_monster_kills, avg(mean_level) AS team_level, avg(gold) AS team_gold
FROM (SELECT *, unnest([month, season]) AS period FROM sides WHERE club_id IS NOT NULL)
GROUP BY ALL
