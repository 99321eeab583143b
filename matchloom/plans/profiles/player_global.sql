-- uses: participants, site_users
SELECT user_id, period, count(*) AS matches, count(*) FILTER (won) AS wins, avg(won::INT) AS winrate,
       (sum(kills) + sum(assists)) / greatest(sum(deaths), 1) AS kda, avg(share) AS contribution
FROM (SELECT *, unnest([month, season]) AS period FROM participants JOIN site_users USING (puuid))
GROUP BY ALL
