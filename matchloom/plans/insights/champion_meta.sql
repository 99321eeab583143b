-- uses: participants
WITH counts AS (
    SELECT month, position AS team_position, championId AS champion_id, count(*) AS picks,
           count(*) FILTER (won) AS wins, avg(won::INT) AS winrate,
           count(*) / sum(count(*)) OVER (PARTITION BY month, position) AS pick_rate
    FROM participants
    WHERE decided AND has_position
    GROUP BY month, position, championId
)
SELECT c.*, earlier.pick_rate AS previous_pick_rate,
       rank() OVER (PARTITION BY c.month, c.team_position ORDER BY c.picks DESC)::INT AS pick_rank
FROM counts c
LEFT JOIN counts earlier
       ON earlier.team_position = c.team_position AND earlier.champion_id = c.champion_id
      AND earlier.month = strftime(strptime(c.month, '%Y-%m') - INTERVAL 1 MONTH, '%Y-%m')
