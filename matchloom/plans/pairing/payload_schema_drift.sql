-- uses: screened
WITH RECURSIVE nodes AS (
    SELECT data_type, strftime(make_timestamp(obtained_at * 1000000::BIGINT), '%Y-%m') AS month, log_offset,
           '$' AS path, document::JSON AS value
    FROM screened
    WHERE data_type IN ('POSTMATCH', 'BYTIME') AND json_type(document) = 'OBJECT'
    UNION ALL
    SELECT data_type, month, log_offset,
           path || coalesce('.' || unnest(json_keys(value)), '[]'),
           unnest(if(json_type(value) = 'OBJECT', json_extract(value, '$.*'), json_extract(value, '$[*]')))
    FROM nodes
    WHERE json_type(value) IN ('OBJECT', 'ARRAY')
), fields AS (
    SELECT data_type, month, path, count(DISTINCT log_offset) AS documents, list_sort(list(DISTINCT kind)) AS kinds
    FROM (
        SELECT *, lower(coalesce(json_type(value), 'null')) AS name,
               if(name = 'varchar', 'string', if(name IN ('bigint', 'ubigint', 'double'), 'number', name)) AS kind
        FROM nodes
    )
    GROUP BY ALL
), months AS (
    SELECT data_type, month, lag(month) OVER (PARTITION BY data_type ORDER BY month) AS previous
    FROM fields
    WHERE path = '$'
), compared AS (
    SELECT m.data_type, m.month, path, coalesce(max(documents) FILTER (f.month = m.month), 0) AS documents,
           coalesce(max(kinds) FILTER (f.month = m.month), []) AS kinds,
           coalesce(max(kinds) FILTER (f.month = previous), []) AS previous_kinds, previous
    FROM months m JOIN fields f ON f.data_type = m.data_type AND f.month IN (m.month, previous)
    WHERE path != '$'
    GROUP BY ALL
)
SELECT * EXCLUDE (previous),
       CASE WHEN previous IS NULL THEN 'baseline' WHEN previous_kinds = [] THEN 'new' WHEN kinds = [] THEN 'vanished'
            WHEN kinds != previous_kinds THEN 'retyped' ELSE 'same' END AS change
FROM compared
