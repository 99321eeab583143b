SELECT task_id,
       CASE WHEN region IN ('europe', 'asia', 'americas', 'sea', 'esports')
            THEN 'https://' || region || '.game.invalid/' END
       || CASE WHEN queue_name = 'riotId' AND len(tag) = 2
               THEN 'riot/account/v1/accounts/by-riot-id/' || url_encode(tag[1]) || '/' || url_encode(tag[2])
               WHEN queue_name = 'matchIds' AND puuid != ''
               THEN 'lol/match/v5/matches/by-puuid/' || url_encode(puuid) || '/ids?startTime=' || start_ts
                    || '&endTime=' || end_ts || '&queue=420&type=ranked&start=0&count=100'
               WHEN queue_name = 'match' AND match_id != '' AND data_type != ''
               THEN 'lol/match/v5/matches/' || url_encode(match_id) || if(data_type = 'POSTMATCH', '', '/timeline')
          END AS url
FROM (SELECT *, string_split(riot_id, '#') AS tag FROM queue_tasks WHERE taken_at IS NULL)
