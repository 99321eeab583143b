-- The half that each match holds at the end of the log.
-- uses: emitted
SELECT match_id, data_type AS held_type, if(data_type = 'BYTIME', 'POSTMATCH', 'BYTIME') AS missing_type,
       log_offset, user_id, (SELECT max(obtained_at)::BIGINT FROM match_envelopes) - obtained_at AS waiting_s
FROM (FROM usable QUALIFY log_offset = max(log_offset) OVER (PARTITION BY match_id))
WHERE log_offset NOT IN (SELECT pair_offset FROM emitted)
