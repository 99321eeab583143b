-- uses: paired
SELECT match_id, owner_id, sum(until - t)::INT AS points, sum(amount * (until - t))::BIGINT AS gold_sum,
       arg_max(amount, t) AS last_gold,
       flatten(list([amount FOR moment IN range((t + 59) // 60 * 60, until, 60)] ORDER BY t)) AS by_minute
FROM (
    SELECT match_id, t, until, unnest([1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 100, 200]) AS owner_id,
           unnest(gold || [list_sum(gold[1:5])::BIGINT, list_sum(gold[6:10])::BIGINT]) AS amount
    FROM (
        SELECT *, coalesce(lead(t) OVER (PARTITION BY match_id ORDER BY t), durationS + 1) AS until
        FROM (SELECT match_id, durationS, unnest(frames, max_depth := 2) FROM paired)
        WHERE t <= durationS
    )
)
GROUP BY ALL
