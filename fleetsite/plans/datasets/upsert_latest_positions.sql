-- uses: history
SELECT vehicle_id, vehicle_timestamp, feed_timestamp, latitude, longitude,
       min(vehicle_timestamp) OVER (PARTITION BY vehicle_id) AS first_seen
FROM history
WHERE located AND timed AND vehicle_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY vehicle_id
    ORDER BY vehicle_timestamp DESC, feed_timestamp DESC NULLS LAST, latitude, longitude
) = 1
