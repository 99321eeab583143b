-- uses: participants, site_users
WITH dated AS (
    SELECT *, make_timestamp(gameStart * 1000000)::DATE AS day FROM participants JOIN site_users USING (puuid)
), counted AS (
    SELECT *, unnest([month, CASE WHEN day BETWEEN '2024-05-15' AND '2024-09-24' THEN '2024-S2'
                                  WHEN day BETWEEN '2024-09-25' AND '2025-01-06' THEN '2024-S3'
                                  WHEN day BETWEEN '2025-01-09' AND '2025-04-29' THEN '2025-S1' END]) AS period
    FROM dated
), keyed AS (
    SELECT 'Global' AS kind, 0 AS champion_id, 'ALL' AS team_position, * FROM counted
    UNION ALL
    SELECT 'SpiderGraph', championId, position, * FROM counted WHERE has_position
), totals AS (
    SELECT kind, user_id, period, champion_id, team_position, count(*) AS matches, avg(won::INT) AS winrate,
           (sum(kills) + sum(assists)) / greatest(sum(deaths), 1) AS kda, avg(share) AS contribution,
           avg(visionScore) FILTER (kind != 'Global') AS vision_score,
           avg(if(position = 'UTILITY', minionsConceded, minionsKilled)) FILTER (kind != 'Global') AS minions,
           [item FOR item IN flatten(list(itemIds)) IF item != 0] AS items
    FROM keyed
    WHERE period IS NOT NULL
    GROUP BY kind, user_id, period, champion_id, team_position
)
SELECT * EXCLUDE (items),
       if(kind = 'Global', NULL, [
           ranked[2] FOR ranked IN list_sort([[-len([1 FOR same IN items IF same = item]), item]
                                              FOR item IN list_distinct(items)])[:6]]) AS item_ids
FROM totals
