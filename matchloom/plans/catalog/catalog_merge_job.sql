-- uses: answered_calls
SELECT match_id, last(status_after ORDER BY step) AS status,
       max(call_id) FILTER (outcome IN ('inserted', 'updated', 'deleted')) AS last_call_id
FROM answered_calls
GROUP BY match_id
HAVING last(present ORDER BY step)
UNION ALL
SELECT match_id, status, NULL FROM match_status ANTI JOIN answered_calls USING (match_id)
