-- uses: usable, results
WITH RECURSIVE timed AS (
    SELECT match_id, log_offset, data_type,
           obtained_at > min(obtained_at) OVER (PARTITION BY match_id ORDER BY log_offset DESC) AS is_late
    FROM usable
), arrivals AS (
    -- Each match is stepped through twice: without its late envelopes, and `repaired` with them.
    SELECT *, row_number() OVER (PARTITION BY repaired, match_id ORDER BY log_offset) AS step
    FROM (SELECT *, unnest([false, true]) AS repaired FROM timed)
    WHERE repaired OR NOT is_late
), slots AS (
    SELECT DISTINCT repaired, match_id, 0::BIGINT AS step,
           NULL::BIGINT AS result_offset, NULL::BIGINT AS timeline_offset
    FROM arrivals
    UNION ALL
    SELECT a.repaired, a.match_id, a.step,
           CASE WHEN data_type = 'POSTMATCH' THEN log_offset WHEN s.timeline_offset IS NULL THEN s.result_offset END,
           CASE WHEN data_type = 'BYTIME' THEN log_offset WHEN s.result_offset IS NULL THEN s.timeline_offset END
    FROM slots s JOIN arrivals a ON a.repaired = s.repaired AND a.match_id = s.match_id AND a.step = s.step + 1
)
SELECT match_id, result_offset, timeline_offset, list_sum([p.kills FOR p IN participants])::BIGINT AS kills,
       CASE WHEN count(*) = 2 THEN 'kept' WHEN bool_or(repaired) THEN 'added' ELSE 'retracted' END AS action
FROM slots JOIN results USING (match_id, result_offset)
WHERE timeline_offset IS NOT NULL
GROUP BY ALL
