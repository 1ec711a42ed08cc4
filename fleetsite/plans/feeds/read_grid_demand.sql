-- uses: ingest_grid_demand
SELECT
    file_name,
    strptime(file_name, 'grid_demand_%Y%m%d_%H%M%S.json') AS captured_at,
    CASE WHEN json_type(document, '$.status') = 'VARCHAR'
         THEN document ->> '$.status' END AS status_text,
    CASE WHEN json_type(document, '$.rows') = 'ARRAY'
         THEN json_array_length(document, '$.rows')::BIGINT END AS row_count,
    CASE WHEN json_type(document, '$.rows[0].time') = 'VARCHAR'
         THEN document ->> '$.rows[0].time' END AS first_time,
    CASE WHEN json_type(document, '$.error.code') IN ('BIGINT', 'UBIGINT')
         THEN try_cast(document ->> '$.error.code' AS BIGINT) END AS error_code
FROM ingest_grid_demand
