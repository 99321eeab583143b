-- The objective events of paired matches, with the killer's team and the event's place in its timeline.
-- uses: paired
SELECT *, CASE WHEN slot BETWEEN 1 AND 5 THEN 100 WHEN slot BETWEEN 6 AND 10 THEN 200 END AS teamId
FROM (SELECT match_id, generate_subscripts(events, 1) AS place, unnest(events, max_depth := 2) FROM paired)
WHERE kind IN ('BUILDING', 'DRAGON', 'VOID')
