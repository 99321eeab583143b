-- uses: participants, site_users
WITH counted AS (SELECT *, unnest([month, season]) AS period FROM participants JOIN site_users USING (puuid))
SELECT kind, user_id, period, champion_id, team_position, record_key,
       (sum(kills) + sum(assists)) / greatest(sum(deaths), 1) AS kda, avg(won::INT) AS winrate,
       avg(share) AS contribution
FROM (
    SELECT *, 'Global' AS kind, 0 AS champion_id, 'ALL' AS team_position, user_id AS record_key FROM counted
    UNION ALL
    SELECT *, 'SpiderGraph', championId, position, period || '-' || user_id FROM counted WHERE has_position
)
GROUP BY ALL
