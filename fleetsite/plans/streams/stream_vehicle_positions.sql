-- uses: snapshot_documents
SELECT
    file_name,
    feed_timestamp,
    entity ->> '$.id' AS entity_id,
    entity ->> '$.vehicle.trip.tripId' AS trip_id,
    entity ->> '$.vehicle.trip.routeId' AS route_id,
    entity ->> '$.vehicle.trip.startTime' AS start_time_raw,
    entity ->> '$.vehicle.trip.startDate' AS start_date,
    try_cast(entity ->> '$.vehicle.position.latitude' AS DOUBLE) AS latitude,
    try_cast(entity ->> '$.vehicle.position.longitude' AS DOUBLE) AS longitude,
    try_cast(entity ->> '$.vehicle.position.bearing' AS DOUBLE) AS bearing,
    entity ->> '$.vehicle.vehicle.id' AS vehicle_id,
    entity ->> '$.vehicle.vehicle.label' AS vehicle_label,
    entity ->> '$.vehicle.currentStatus' AS current_status,
    try_cast(entity ->> '$.vehicle.timestamp' AS BIGINT) AS vehicle_timestamp,
    CASE WHEN vehicle_timestamp BETWEEN 0 AND 253402300799
         THEN make_timestamp(vehicle_timestamp * 1000000) END AS vehicle_datetime,
    CASE WHEN feed_timestamp BETWEEN 0 AND 253402300799
         THEN make_timestamp(feed_timestamp * 1000000) END AS feed_datetime,
    coalesce(round(try_cast(exact_kmh::VARCHAR AS DECIMAL(38, 20)), 2)::DOUBLE, exact_kmh) AS speed_kmh
FROM (
    SELECT *, try_cast(entity ->> '$.vehicle.position.speed' AS DOUBLE) * 3.6::DOUBLE AS exact_kmh
    FROM (
        SELECT
            file_name,
            try_cast(document ->> '$.header.timestamp' AS BIGINT) AS feed_timestamp,
            unnest(json_extract(document, '$.entity[*]')) AS entity
        FROM snapshot_documents
    )
)
