-- uses: regions
SELECT log_offset, region, region || '-riotId' AS queue,
       len(string_split(riot_id, '#')) = 2 AS tag_valid,
       CASE WHEN tag_valid THEN split_part(riot_id, '#', 1) END AS game_name,
       CASE WHEN tag_valid THEN split_part(riot_id, '#', 2) END AS tag_line
FROM download_requests LEFT JOIN regions USING (server)
