-- uses: sides
SELECT match_id, teamId AS team_id, club_id, won, kills, deaths, assists, damage_dealt, gold, vision_score, mean_level,
       buildings, dragons, void_monsters, opened_lanes
FROM sides
