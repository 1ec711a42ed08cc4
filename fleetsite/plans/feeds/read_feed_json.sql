-- uses: snapshot_documents
SELECT
    file_name,
    try_strptime(regexp_extract(file_name, '^transit_vehicles_(\d{8}_\d{6})\.json$', 1),
                 '%Y%m%d_%H%M%S') AS captured_at,
    document IS NOT NULL AS well_formed,
    try_cast(document ->> '$.header.timestamp' AS BIGINT) AS feed_timestamp,
    CASE WHEN well_formed THEN coalesce(json_array_length(document, '$.entity'), 0)::BIGINT END
        AS entity_count
FROM snapshot_documents
