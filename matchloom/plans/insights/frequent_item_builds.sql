-- uses: participants
WITH RECURSIVE inventories AS (
    SELECT match_id, slot, championId, won, itemIds, count(*) OVER (PARTITION BY championId) AS all_builds
    FROM participants
    WHERE decided
), items AS (
    SELECT DISTINCT match_id, slot, item FROM (SELECT *, unnest(itemIds) AS item FROM inventories) WHERE item != 0
), subsets AS (
    SELECT match_id, slot, [item] AS members FROM items
    UNION ALL
    SELECT match_id, slot, list_append(members, item)
    FROM subsets JOIN items USING (match_id, slot)
    WHERE item > members[-1]
)
SELECT championId AS champion_id, array_to_string(members, ',') AS item_set, len(members)::INT AS item_count,
       count(*) AS builds, count(*) / all_builds AS support, avg(won::INT) AS winrate
FROM subsets JOIN inventories USING (match_id, slot)
WHERE len(members) >= 2
GROUP BY championId, members, all_builds
HAVING count(*) >= 3 AND 10 * count(*) >= all_builds
