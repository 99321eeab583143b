-- The pairs of the arrival-order rule, found by stepping through each match's envelopes.
-- uses: usable
WITH RECURSIVE arrivals AS (
    SELECT match_id, log_offset, data_type, row_number() OVER (PARTITION BY match_id ORDER BY log_offset) AS step
    FROM usable
), slots AS (
    SELECT DISTINCT match_id, 0::BIGINT AS step, NULL::BIGINT AS result_offset, NULL::BIGINT AS timeline_offset
    FROM arrivals
    UNION ALL
    SELECT a.match_id, a.step,
           CASE WHEN data_type = 'POSTMATCH' THEN log_offset WHEN s.timeline_offset IS NULL THEN s.result_offset END,
           CASE WHEN data_type = 'BYTIME' THEN log_offset WHEN s.result_offset IS NULL THEN s.timeline_offset END
    FROM slots s JOIN arrivals a ON a.match_id = s.match_id AND a.step = s.step + 1
)
SELECT match_id, result_offset, timeline_offset, greatest(result_offset, timeline_offset) AS pair_offset
FROM slots
WHERE result_offset IS NOT NULL AND timeline_offset IS NOT NULL
