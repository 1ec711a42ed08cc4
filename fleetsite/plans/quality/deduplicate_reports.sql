SELECT
    vehicle_id, vehicle_timestamp, feed_timestamp, latitude, longitude, speed_mps,
    count(*) OVER copies AS copy_count,
    max(feed_timestamp) OVER copies AS last_feed_timestamp,
    count(DISTINCT (latitude, longitude)) OVER copies > 1 AS positions_differ
FROM vehicle_reports
WHERE vehicle_id IS NOT NULL AND vehicle_timestamp IS NOT NULL
WINDOW copies AS (PARTITION BY vehicle_id, vehicle_timestamp)
QUALIFY row_number() OVER (copies ORDER BY feed_timestamp, latitude, longitude, speed_mps) = 1
