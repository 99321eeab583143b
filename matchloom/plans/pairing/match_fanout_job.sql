-- uses: emitted, results
SELECT pair_offset, unnest(['archive', 'player', 'team', 'game']) AS feed, match_id,
       unnest([NULL, 'player', 'team', 'team']) AS stats_key, unnest([2, 10, 2, 1]) AS entries,
       list_sum([p.kills FOR p IN participants])::BIGINT AS kills,
       list_sum([p.goldEarned FOR p IN participants])::BIGINT AS gold
FROM emitted JOIN results USING (match_id, result_offset)
