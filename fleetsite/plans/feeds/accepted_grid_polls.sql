SELECT
    *,
    strftime(captured_at, 'grid_demand_%Y%m%d_%H%M%S.json') AS file_name,
    try_cast(body AS JSON) AS document,
    CASE json_type(document)
        WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' WHEN 'VARCHAR' THEN 'string'
        WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' ELSE 'number'
    END AS json_kind
FROM grid_polls
WHERE http_status < 400 AND json_valid(body)
