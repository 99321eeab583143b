-- uses: sides
SELECT match_id, teamId AS team_id, entry.key AS metric, if(entry.key = 'dominance', 'Contribution', 'Summary') AS kind,
       club_id, entry.value::DOUBLE AS amount
FROM (
    SELECT *, unnest(map_entries(MAP {
        'damageDealt': damage_dealt, 'kills': kills, 'damageDealtToBuildings': building_damage,
        'damageDealtToEliteMonsters': elite_damage, 'legendaryItems': legendary_items, 'gold': gold,
        'buildings': buildings, 'eliteMonsters': dragons + void_monsters,
        'dominance': (damage_dealt + gold) / nullif(match_score, 0)})) AS entry
    FROM (SELECT *, sum(damage_dealt + gold) OVER (PARTITION BY match_id) AS match_score FROM sides)
)
