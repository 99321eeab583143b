-- uses: paired
WITH leads AS (
    SELECT match_id, t, (if(winningTeam = 100, 1, -1) * (list_sum(gold[1:5]) - list_sum(gold[6:10])))::BIGINT AS ahead
    FROM (SELECT match_id, winningTeam, unnest(frames, max_depth := 2) FROM paired WHERE decided)
), flips AS (
    SELECT match_id, t, sign(ahead) != lag(sign(ahead)) OVER (PARTITION BY match_id ORDER BY t) AS flipped
    FROM leads
    WHERE ahead != 0
)
SELECT match_id, greatest(max(ahead), 0) AS max_lead, greatest(-min(ahead), 0) AS max_deficit,
       first(t ORDER BY ahead, t) FILTER (ahead < 0) AS deficit_at_s,
       (count(*) FILTER (flipped))::INT AS lead_changes, arg_max(ahead, t) FILTER (t <= 900) AS lead_at_15
FROM leads LEFT JOIN flips USING (match_id, t)
GROUP BY ALL
