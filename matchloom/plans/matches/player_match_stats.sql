-- uses: player_metrics
SELECT match_id, slot, puuid, teamId AS team_id, position AS team_position, championId AS champion_id,
       kills, deaths, assists, won, (kills::BIGINT + assists) / greatest(deaths, 1) AS kda,
       time_spent_living, gold_usage, buildings_killed, buildings_assisted, elite_assisted
FROM player_metrics
