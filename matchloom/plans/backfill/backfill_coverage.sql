-- uses: ranked, site_users, usable
SELECT user_id, month, count(*) AS listed,
       count(*) FILTER (halves = 2) AS paired, count(*) FILTER (halves = 1) AS half_done,
       count(*) FILTER (halves IS NULL) AS untouched, paired / listed AS coverage
FROM (
    SELECT DISTINCT user_id, strftime(epoch_ms(game_start * 1000), '%Y-%m') AS month, match_id
    FROM ranked JOIN site_users USING (puuid)
    WHERE game_start IS NOT NULL
)
LEFT JOIN (SELECT match_id, count(DISTINCT data_type) AS halves FROM usable GROUP BY ALL) USING (match_id)
GROUP BY user_id, month
