-- uses: results, timelines, site_users
WITH newest AS (
    SELECT match_id, cutoff, max(result_offset) AS result_offset
    FROM (
        SELECT *, unnest([epoch(TIMESTAMP '2025-01-01'), 'infinity'::DOUBLE]) AS cutoff
        FROM results
        JOIN (SELECT match_id, min(timeline_at) AS timeline_at FROM timelines GROUP BY ALL) USING (match_id)
    )
    WHERE result_at < cutoff AND timeline_at < cutoff
    GROUP BY ALL
), totals AS (
    SELECT isfinite(cutoff) AS is_older, user_id, strftime(epoch_ms(gameStart * 1000), '%Y-%m') AS month,
           {'matches': count(*), 'wins': count(*) FILTER (teamId = winningTeam), 'kills': sum(kills)::BIGINT,
            'deaths': sum(deaths)::BIGINT, 'assists': sum(assists)::BIGINT} AS numbers
    FROM (SELECT *, unnest(participants, max_depth := 2) FROM newest JOIN results USING (match_id, result_offset))
    JOIN site_users USING (puuid)
    GROUP BY ALL
)
SELECT user_id, month, unnest(whole.numbers),
       CASE WHEN older.numbers IS NULL THEN 'inserted' WHEN older.numbers = whole.numbers THEN 'unchanged'
            ELSE 'updated' END AS outcome
FROM (FROM totals WHERE NOT is_older) whole LEFT JOIN (FROM totals WHERE is_older) older USING (user_id, month)
