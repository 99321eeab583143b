-- uses: participants, site_users
SELECT user_id, period, championId AS champion_id, position AS team_position,
       row_number() OVER (PARTITION BY user_id, period, championId, position ORDER BY count(*) DESC, item_id)::INT
           AS item_rank,
       item_id, count(*) AS uses
FROM (
    SELECT *, unnest([month, season]) AS period
    FROM (SELECT *, unnest(itemIds) AS item_id FROM participants JOIN site_users USING (puuid) WHERE has_position)
)
WHERE item_id != 0
GROUP BY user_id, period, championId, position, item_id
QUALIFY item_rank <= 6
