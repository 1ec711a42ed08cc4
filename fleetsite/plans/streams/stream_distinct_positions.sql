-- uses: history
SELECT DISTINCT vehicle_id, vehicle_timestamp, latitude, longitude
FROM history
WHERE located AND timed AND vehicle_id IS NOT NULL
