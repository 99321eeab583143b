-- Every usable timeline, parsed.
-- uses: usable
SELECT match_id, log_offset AS timeline_offset, obtained_at AS timeline_at, unnest(from_json(payload, '{
    "frames": [{"t": "INT", "gold": ["BIGINT"]}],
    "events": [{"t": "INT", "kind": "VARCHAR", "lane": "VARCHAR", "slot": "INT", "assists": ["INT"]}]}'))
FROM usable
WHERE data_type = 'BYTIME'
