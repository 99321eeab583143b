-- uses: emitted, results, site_users
SELECT user_id, strftime(epoch_ms(gameStart * 1000), '%Y-%m') AS month, count(*) AS matches,
       count(*) FILTER (teamId = winningTeam) / count(*) AS winrate,
       (sum(kills) + sum(assists)) / greatest(sum(deaths), 1) AS kda,
       avg((damageDealt + goldEarned) / nullif(team_score, 0)) AS contribution
FROM (
    SELECT *, sum(damageDealt + goldEarned) OVER (PARTITION BY match_id, teamId) AS team_score
    FROM (
        SELECT match_id, gameStart, winningTeam, unnest(participants, max_depth := 2)
        FROM results
        WHERE result_offset IN (SELECT arg_min(result_offset, pair_offset) FROM emitted GROUP BY match_id)
    )
)
JOIN site_users USING (puuid)
GROUP BY ALL
