-- uses: usable
WITH RECURSIVE arrivals AS (
    SELECT match_id, log_offset, data_type, obtained_at::BIGINT AS obtained_at,
           row_number() OVER (PARTITION BY match_id ORDER BY log_offset) AS step,
           (1 + 3 * (log_offset::HUGEINT - (SELECT min(log_offset) FROM match_envelopes))
                // (SELECT max(log_offset)::HUGEINT - min(log_offset) + 1 FROM match_envelopes))::INT AS run_no
    FROM usable
), clocks AS (
    SELECT ending::INT AS ending, max(obtained_at) AS clock
    FROM range(1, 4) AS runs(ending) JOIN arrivals ON run_no <= ending
    GROUP BY ALL
), halves AS (
    -- `expires_in` is the run at whose end a half leaves, if it is still held then.
    SELECT *, (SELECT min(ending) FROM clocks WHERE ending >= run_no AND clock - obtained_at > 86400) AS expires_in
    FROM arrivals
), steps AS (
    -- `effect` is what an arrival does to the half that was held, and `met` is that half.
    SELECT *, NULL::VARCHAR AS effect, NULL::BIGINT AS met FROM halves WHERE step = 1
    UNION ALL
    SELECT a.*,
           CASE WHEN s.effect = 'paired' OR s.expires_in < a.run_no THEN NULL
                WHEN a.data_type = s.data_type THEN 'replaced'
                ELSE 'paired' END,
           s.log_offset
    FROM steps s JOIN halves a ON a.match_id = s.match_id AND a.step = s.step + 1
)
SELECT s.log_offset, s.match_id,
       CASE WHEN s.effect = 'paired' THEN 'paired'
            ELSE coalesce(later.effect, if(s.expires_in IS NULL, 'waiting', 'expired')) END AS outcome,
       CASE WHEN s.effect = 'paired' THEN s.run_no ELSE coalesce(later.run_no, s.expires_in) END AS run_no,
       CASE WHEN s.effect = 'paired' THEN s.met WHEN later.effect = 'paired' THEN later.log_offset END
           AS partner_offset,
       CASE WHEN outcome = 'expired' THEN if(s.data_type = 'BYTIME', 'POSTMATCH', 'BYTIME') END AS refetch_type
FROM steps s LEFT JOIN steps later ON later.met = s.log_offset AND later.effect IS NOT NULL
