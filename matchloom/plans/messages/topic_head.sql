SELECT * FROM match_envelopes ORDER BY log_offset LIMIT 10
