-- uses: usable
WITH RECURSIVE arrivals AS (
    SELECT match_id, log_offset, data_type, obtained_at::BIGINT AS obtained_at,
           row_number() OVER (PARTITION BY match_id ORDER BY log_offset) AS step
    FROM usable
), steps AS (
    -- `effect` is what an arrival does to the half that was waiting, and `met` is that half.
    SELECT *, NULL::VARCHAR AS effect, NULL::BIGINT AS met FROM arrivals WHERE step = 1
    UNION ALL
    SELECT a.*,
           CASE WHEN s.effect = 'paired' THEN NULL
                WHEN a.obtained_at - s.obtained_at > 86400 THEN 'unpaired'
                WHEN a.data_type = s.data_type THEN 'replaced'
                ELSE 'paired' END,
           s.log_offset
    FROM steps s JOIN arrivals a ON a.match_id = s.match_id AND a.step = s.step + 1
)
SELECT s.log_offset, s.match_id, s.data_type,
       CASE WHEN s.effect = 'paired' THEN 'paired' ELSE coalesce(later.effect, 'unpaired') END AS outcome,
       CASE WHEN s.effect = 'paired' THEN s.met WHEN later.effect = 'paired' THEN later.log_offset END AS partner_offset
FROM steps s LEFT JOIN steps later ON later.met = s.log_offset
