SELECT
    file_name,
    try_cast(header.timestamp AS BIGINT) AS feed_timestamp,
    generate_subscripts(entity, 1)::INT AS entity_no,
    unnest(entity).id AS entity_id
FROM lean_snapshots
