-- uses: ranked, site_users, paired, patterns
SELECT DISTINCT puuid, match_id, unnest(['POSTMATCH', 'BYTIME']) AS data_type, user_id
FROM ranked JOIN site_users USING (puuid) ANTI JOIN match_status USING (match_id)
ANTI JOIN (FROM paired WHERE regexp_full_match(match_id, (SELECT match_id_pattern FROM patterns))) USING (match_id)
