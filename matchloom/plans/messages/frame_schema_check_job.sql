SELECT message_id, m.topic,
       CASE WHEN m.schema_id IS NULL THEN 'broken' WHEN s.topic IS NULL THEN 'unknown'
            WHEN s.topic != m.topic THEN 'foreign' WHEN s.schema_json = latest.schema_json THEN 'current'
            ELSE 'older' END AS outcome,
       m.schema_id, s.topic AS schema_topic, latest.schema_id AS current_id
FROM (
    SELECT *, CASE WHEN hex(record_bytes) LIKE '00________%' THEN ('0x' || hex(record_bytes)[3:10])::BIGINT END
                  AS schema_id
    FROM wire_messages
) m
LEFT JOIN wire_schemas s ON s.schema_id = m.schema_id
LEFT JOIN (FROM wire_schemas QUALIFY schema_id = max(schema_id) OVER (PARTITION BY topic)) latest
    ON latest.topic = m.topic
