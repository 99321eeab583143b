-- Every download request with its region and account.
-- uses: regions
SELECT *, coalesce(supplied, found) AS account
FROM (
    SELECT r.log_offset, r.requested_at, r.user_id, home.region,
           CASE WHEN home.region IS NOT NULL THEN nullif(r.puuid, '') END AS supplied,
           (SELECT min(p.puuid) FROM players p JOIN regions there USING (server)
            WHERE p.riot_id = r.riot_id AND there.region = home.region AND len(string_split(p.riot_id, '#')) = 2
           ) AS found
    FROM download_requests r LEFT JOIN regions home USING (server)
)
