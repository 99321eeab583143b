-- uses: open_downloads
SELECT user_id, riot_id, server, puuid, if(failed > 0, 'FAILED', 'COMPLETED') AS status, first_reason AS failure_reason,
       done, failed
FROM open_downloads
WHERE waiting = 0 AND done + failed > 0
