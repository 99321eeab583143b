-- uses: screened
SELECT log_offset, match_id, data_type, reason FROM screened WHERE reason IS NOT NULL
