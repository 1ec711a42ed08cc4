SELECT
    feed_timestamp,
    item.id AS entity_id,
    item.vehicle.trip.tripId AS trip_id,
    item.vehicle.trip.routeId AS route_id,
    item.vehicle.trip.startTime AS start_time_raw,
    item.vehicle.trip.startDate AS start_date,
    item.vehicle.position.latitude AS latitude,
    item.vehicle.position.longitude AS longitude,
    item.vehicle.position.bearing::DOUBLE AS bearing,
    item.vehicle.vehicle.id AS vehicle_id,
    NULL::VARCHAR AS vehicle_label,
    NULL::VARCHAR AS current_status,
    try_cast(item.vehicle.timestamp AS BIGINT) AS vehicle_timestamp,
    CASE WHEN vehicle_timestamp BETWEEN 0 AND 253402300799
         THEN make_timestamp(vehicle_timestamp * 1000000) END AS vehicle_datetime,
    CASE WHEN feed_timestamp BETWEEN 0 AND 253402300799
         THEN make_timestamp(feed_timestamp * 1000000) END AS feed_datetime,
    NULL::DOUBLE AS speed_kmh
FROM (
    SELECT try_cast(header.timestamp AS BIGINT) AS feed_timestamp, unnest(entity) AS item
    FROM lean_snapshots
)
