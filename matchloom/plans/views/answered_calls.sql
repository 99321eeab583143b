-- The calls with a well-formed id, answered by stepping through each match's calls.
-- uses: patterns
WITH RECURSIVE calls AS (
    SELECT match_id, call_id, call_type, status, match_id IN (SELECT match_id FROM player_match) AS linked,
           row_number() OVER (PARTITION BY match_id ORDER BY call_id) AS step
    FROM catalog_calls
    WHERE regexp_full_match(match_id, (SELECT match_id_pattern FROM patterns))
      AND call_type IN ('lookup', 'players', 'insert', 'mark', 'delete')
), states AS (
    SELECT match_id, 0::BIGINT AS step, NULL::BIGINT AS call_id, NULL::VARCHAR AS outcome,
           m.match_id IS NOT NULL AS present, m.status AS status_after
    FROM (SELECT DISTINCT match_id FROM calls) LEFT JOIN match_status m USING (match_id)
    UNION ALL
    SELECT match_id, step, call_id, outcome,
           CASE outcome WHEN 'inserted' THEN true WHEN 'deleted' THEN false ELSE present END,
           CASE outcome WHEN 'inserted' THEN status WHEN 'updated' THEN 'DOWNLOADED' WHEN 'deleted' THEN NULL
                ELSE status_after END
    FROM (
        SELECT c.*, present, status_after,
               CASE WHEN call_type = 'insert' AND coalesce(status, '') = '' THEN 'invalid_status'
                    WHEN call_type = 'insert' THEN if(present, 'exists', 'inserted')
                    WHEN NOT present THEN 'not_found'
                    WHEN call_type = 'mark' THEN if(status_after = 'QUEUED', 'updated', 'unchanged')
                    WHEN call_type = 'delete' THEN if(linked, 'referenced', 'deleted')
                    ELSE 'ok' END AS outcome
        FROM states s JOIN calls c ON c.match_id = s.match_id AND c.step = s.step + 1
    )
)
SELECT * FROM states WHERE step > 0
