-- Every usable result, parsed.
-- uses: usable
SELECT match_id, log_offset AS result_offset, obtained_at AS result_at, unnest(from_json(payload, '{
    "gameStart": "BIGINT", "durationS": "INT", "queueId": "INT", "winningTeam": "INT",
    "team100Id": "VARCHAR", "team200Id": "VARCHAR",
    "participants": [{
        "slot": "INT", "puuid": "VARCHAR", "teamId": "INT", "position": "VARCHAR", "championId": "INT",
        "kills": "INT", "deaths": "INT", "assists": "INT", "damageDealt": "BIGINT", "damageDealtToBuildings": "INT",
        "damageDealtToEliteMonsters": "INT", "goldEarned": "INT", "goldSpent": "INT", "minionsKilled": "INT",
        "level": "INT", "legendaryItems": "INT", "visionScore": "INT", "minionsConceded": "INT", "secondsDead": "INT",
        "itemIds": ["INT"]}]}'))
FROM usable
WHERE data_type = 'POSTMATCH'
