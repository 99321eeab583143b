-- uses: participants
SELECT puuid, if(has_position, position, 'UNKNOWN') AS team_position, championId AS champion_id, month,
       count(*) AS matches, avg(kills) AS average_kills
FROM participants
GROUP BY ALL
