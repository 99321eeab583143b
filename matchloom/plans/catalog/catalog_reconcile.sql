-- uses: usable, participants
SELECT match_id,
       CASE WHEN missing_links IS NOT NULL AND catalogued IS NULL THEN 'uncatalogued'
            WHEN status = 'DOWNLOADED' AND missing_links IS NULL THEN 'missing_documents'
            WHEN status = 'QUEUED' AND missing_links IS NOT NULL THEN 'still_queued'
            WHEN missing_links > 0 THEN 'roster_gap' END AS finding,
       status, coalesce(types, 0)::INT AS halves, missing_links
FROM (SELECT *, true AS catalogued FROM match_status)
FULL JOIN (
    SELECT p.match_id, (count(*) - count(l.puuid))::INT AS missing_links
    FROM participants p LEFT JOIN player_match l USING (match_id, puuid)
    GROUP BY ALL
) USING (match_id)
LEFT JOIN (SELECT match_id, count(DISTINCT data_type) AS types FROM usable GROUP BY ALL) USING (match_id)
WHERE finding IS NOT NULL
