-- The participants of paired matches.
-- uses: paired
SELECT *,
       coalesce(teamId = winningTeam, false) AS won,
       coalesce(position IN ('TOP', 'JUNGLE', 'MID', 'BOT', 'UTILITY'), false) AS has_position,
       damageDealt + goldEarned AS score,
       score / nullif(sum(damageDealt + goldEarned) OVER (PARTITION BY match_id, teamId), 0) AS share
FROM (
    SELECT match_id, gameStart, durationS, winningTeam, team100Id, team200Id, month, season, decided,
           unnest(paired.participants, max_depth := 2)
    FROM paired
)
