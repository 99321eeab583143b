-- uses: objectives
SELECT season, kind, count(*) AS matches, count(*) FILTER (teamId = winningTeam) AS wins, wins / matches AS winrate,
       avg(t) AS mean_time_s
FROM (
    FROM objectives WHERE teamId IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY match_id, kind ORDER BY t, place) = 1
)
JOIN paired USING (match_id)
WHERE decided
GROUP BY season, kind
