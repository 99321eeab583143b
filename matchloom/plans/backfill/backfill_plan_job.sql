-- uses: request_windows, ranked
SELECT DISTINCT log_offset AS request_offset, match_id, unnest(['POSTMATCH', 'BYTIME']) AS data_type, user_id, puuid,
       region || '-match' AS queue
FROM request_windows JOIN ranked USING (puuid)
WHERE game_start BETWEEN start_ts AND end_ts
