-- uses: answered_calls
SELECT call_id, call_type, coalesce(outcome, 'invalid_id') AS outcome, status_after
FROM catalog_calls LEFT JOIN answered_calls USING (call_id)
WHERE call_type IN ('lookup', 'players', 'insert', 'mark', 'delete')
