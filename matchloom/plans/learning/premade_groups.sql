-- uses: participants
WITH RECURSIVE members AS (
    SELECT match_id, teamId, puuid, count(*) OVER (PARTITION BY puuid) AS matches FROM participants
), links AS (
    SELECT a.puuid, b.puuid AS partner
    FROM members a JOIN members b USING (match_id, teamId)
    WHERE a.puuid != b.puuid
    GROUP BY ALL
    HAVING count(*) >= 3 AND 4 * count(*) >= max(a.matches) AND 4 * count(*) >= max(b.matches)
), reachable AS (
    SELECT puuid, partner AS reached FROM links
    UNION
    SELECT r.puuid, l.partner FROM reachable r JOIN links l ON l.puuid = r.reached
)
SELECT puuid, min(reached) AS group_id, count(*) AS group_size,
       (SELECT count(*) FROM links WHERE links.puuid = reachable.puuid) AS partners
FROM reachable
GROUP BY puuid
