-- uses: flatten_vehicle_positions, flatten_feed_variant
-- The flat reports of both snapshot feeds, with trust, hour and cell.
SELECT
    *,
    (1 - 0.3 * coalesce(latitude = 0 OR longitude = 0, false)::INT
       - 0.2 * (speed_kmh IS NULL OR speed_kmh < 0)::INT
       - 0.1 * (bearing IS NULL)::INT)::DOUBLE AS trust_score,
    hour(vehicle_datetime)::INT AS hour_of_day,
    coalesce(round(try_cast(latitude::VARCHAR AS DECIMAL(38, 20)), 3)::DOUBLE, latitude) AS cluster_lat,
    coalesce(round(try_cast(longitude::VARCHAR AS DECIMAL(38, 20)), 3)::DOUBLE, longitude) AS cluster_lon
FROM (
    SELECT 'feed_files' AS source, * FROM flatten_vehicle_positions
    UNION ALL
    SELECT 'lean_snapshots', * FROM flatten_feed_variant
)
