-- Participants with the metrics that need both documents.
-- uses: participants, objectives
SELECT p.*,
       1 - secondsDead / nullif(durationS, 0) AS time_spent_living,
       goldSpent / nullif(goldEarned, 0) AS gold_usage,
       buildings_killed, buildings_assisted, elite_assisted
FROM participants p
JOIN (
    SELECT match_id, p.slot,
           count(*) FILTER (kind = 'BUILDING' AND o.slot = p.slot) AS buildings_killed,
           count(*) FILTER (kind = 'BUILDING' AND list_contains(o.assists, p.slot)) AS buildings_assisted,
           count(*) FILTER (kind != 'BUILDING' AND (o.slot = p.slot OR list_contains(o.assists, p.slot)))
               AS elite_assisted
    FROM participants p LEFT JOIN objectives o USING (match_id)
    GROUP BY ALL
) USING (match_id, slot)
