-- uses: participants
SELECT match_id, slot, teamId AS team_id, share AS team_contribution,
       score / nullif(sum(score) OVER game, 0) AS match_contribution,
       sum(score) OVER (PARTITION BY match_id, teamId) / nullif(sum(score) OVER game, 0) AS dominance,
       winningTeam AS winning_team,
       if(sum(if(teamId = 100, score, -score)) OVER game >= 0, 100, 200) AS predicted_winning_team
FROM participants
WINDOW game AS (PARTITION BY match_id)
