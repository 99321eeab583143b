-- uses: participants
SELECT puuid, match_id, match_no, recent_winrate, recent_kda,
       if(won, 1, -1) * row_number() OVER (PARTITION BY puuid, won, run ORDER BY match_no) AS streak
FROM (
    SELECT puuid, match_id, won, row_number() OVER recent AS match_no, avg(won::INT) OVER recent AS recent_winrate,
           (sum(kills) OVER recent + sum(assists) OVER recent) / greatest(sum(deaths) OVER recent, 1) AS recent_kda,
           match_no - row_number() OVER (PARTITION BY puuid, won ORDER BY gameStart, match_id) AS run
    FROM participants
    WHERE decided
    WINDOW recent AS (PARTITION BY puuid ORDER BY gameStart, match_id ROWS 9 PRECEDING)
)
