-- uses: patterns
SELECT call_id, call_type, c.match_id,
       CASE WHEN regexp_full_match(c.match_id, (SELECT match_id_pattern FROM patterns)) IS NOT TRUE THEN 'invalid_id'
            WHEN known.match_id IS NULL THEN 'not_found' ELSE 'ok' END AS outcome,
       CASE WHEN call_type = 'lookup' THEN known.status END AS status,
       CASE WHEN call_type = 'players' THEN known.puuids END AS puuids
FROM catalog_calls c
LEFT JOIN (
    SELECT match_id, status, coalesce(list(puuid ORDER BY puuid) FILTER (puuid IS NOT NULL), []) AS puuids
    FROM match_status LEFT JOIN player_match USING (match_id)
    WHERE regexp_full_match(match_id, (SELECT match_id_pattern FROM patterns))
    GROUP BY ALL
) known ON known.match_id = c.match_id
WHERE call_type IN ('lookup', 'players')
