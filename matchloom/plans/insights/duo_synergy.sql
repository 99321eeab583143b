-- uses: participants
WITH records AS (
    SELECT puuid, count(*) AS matches, count(*) FILTER (won) AS wins FROM participants WHERE decided GROUP BY ALL
), duos AS (
    SELECT a.puuid AS puuid_a, b.puuid AS puuid_b, count(*) AS together, count(*) FILTER (a.won) AS shared_wins
    FROM participants a JOIN participants b USING (match_id, teamId)
    WHERE a.decided AND a.puuid < b.puuid
    GROUP BY ALL
)
SELECT puuid_a, puuid_b, together, shared_wins / together AS winrate_together,
       (a.wins - shared_wins) / nullif(a.matches - together, 0) AS winrate_a_apart,
       (b.wins - shared_wins) / nullif(b.matches - together, 0) AS winrate_b_apart
FROM duos JOIN records a ON a.puuid = puuid_a JOIN records b ON b.puuid = puuid_b
WHERE together >= 3
