-- Each match that has both halves, with the newest copy of each.
-- uses: results, timelines
SELECT *,
       strftime(epoch_ms(gameStart * 1000), '%Y-%m') AS month,
       year(epoch_ms(gameStart * 1000)) || '-S' || ((month(epoch_ms(gameStart * 1000)) + 3) // 4) AS season,
       coalesce(winningTeam IN (100, 200), false) AS decided
FROM (FROM results QUALIFY result_offset = max(result_offset) OVER (PARTITION BY match_id))
JOIN (FROM timelines QUALIFY timeline_offset = max(timeline_offset) OVER (PARTITION BY match_id)) USING (match_id)
