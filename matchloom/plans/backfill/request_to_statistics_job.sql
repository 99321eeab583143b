-- uses: resolved, request_windows, ranked, participants
SELECT user_id, puuid, count(match_id) AS planned, count(slot) AS played, count(*) FILTER (won) AS wins,
       (sum(kills) + sum(assists)) / greatest(sum(deaths), 1) AS kda
FROM (SELECT DISTINCT user_id, account AS puuid FROM resolved WHERE account IS NOT NULL)
LEFT JOIN (
    SELECT DISTINCT user_id, puuid, match_id
    FROM request_windows JOIN ranked USING (puuid)
    WHERE game_start BETWEEN start_ts AND end_ts
) USING (user_id, puuid)
LEFT JOIN participants USING (match_id, puuid)
GROUP BY user_id, puuid
