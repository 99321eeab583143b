-- uses: ranked, site_users
SELECT DISTINCT puuid, match_id, unnest(['POSTMATCH', 'BYTIME']) AS data_type, user_id
FROM ranked JOIN site_users USING (puuid)
WHERE match_id NOT IN (SELECT match_id FROM match_status)
