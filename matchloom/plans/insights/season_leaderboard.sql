-- uses: participants, site_users, regions
SELECT season, region, team_position,
       row_number() OVER (PARTITION BY season, region, team_position ORDER BY kda DESC, matches DESC, user_id)::INT
           AS place,
       user_id, matches, wins, kda
FROM (
    SELECT season, region, position AS team_position, user_id, count(*) AS matches, count(*) FILTER (won) AS wins,
           (sum(kills) + sum(assists)) / greatest(sum(deaths), 1) AS kda
    FROM participants JOIN site_users USING (puuid) JOIN regions USING (server)
    WHERE decided AND has_position
    GROUP BY ALL
)
WHERE matches >= 3
QUALIFY place <= 10
