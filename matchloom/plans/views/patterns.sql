-- The forms of a match id and of a UUID.
-- uses: regions
SELECT '(' || string_agg(server, '|') || ')_[0-9]{10}' AS match_id_pattern,
       '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}' AS uuid_pattern
FROM regions
