-- uses: player_metrics, site_users
SELECT user_id, period, championId AS champion_id, position AS team_position, count(*) AS matches_played,
       avg(won::INT) AS winrate, avg(share) AS contribution,
       (sum(kills) + sum(assists)) / greatest(sum(deaths), 1) AS kda,
       avg(time_spent_living) AS time_spent_living, avg(visionScore) AS vision_score, avg(gold_usage) AS gold_usage,
       avg(elite_assisted) AS elite_assisted,
       avg(buildings_killed) FILTER (position != 'UTILITY') AS buildings_killed,
       avg(buildings_assisted) FILTER (position = 'UTILITY') AS buildings_assisted,
       avg(minionsKilled) FILTER (position != 'UTILITY') AS minions_killed,
       avg(minionsConceded) FILTER (position = 'UTILITY') AS minions_conceded
FROM (SELECT *, unnest([month, season]) AS period FROM player_metrics JOIN site_users USING (puuid) WHERE has_position)
GROUP BY ALL
