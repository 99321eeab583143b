-- uses: patterns
SELECT call_id, match_id, outcome, CASE WHEN outcome = 'ok' THEN status END AS status
FROM (
    SELECT call_id, c.match_id, m.status,
           CASE WHEN regexp_full_match(c.match_id, (SELECT match_id_pattern FROM patterns)) IS NOT TRUE
                    THEN 'invalid_id'
                WHEN m.match_id IS NULL THEN 'not_found' ELSE 'ok' END AS outcome
    FROM catalog_calls c LEFT JOIN match_status m USING (match_id)
    WHERE call_type = 'lookup'
)
