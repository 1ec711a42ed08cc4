-- uses: history
WITH exact AS (
    SELECT *, latitude::VARCHAR::DECIMAL(38, 20) AS lat, longitude::VARCHAR::DECIMAL(38, 20) AS lon
    FROM history
    WHERE located
), binned AS (
    SELECT
        vehicle_id,
        finite_kmh,
        unnest([1, 2, 3, 4]) AS zoom_level,
        unnest([round(lat, 1)::DOUBLE, round(lat, 2)::DOUBLE, round(lat, 3)::DOUBLE,
                round(lat, 4)::DOUBLE]) AS cluster_lat,
        unnest([round(lon, 1)::DOUBLE, round(lon, 2)::DOUBLE, round(lon, 3)::DOUBLE,
                round(lon, 4)::DOUBLE]) AS cluster_lon
    FROM exact
)
SELECT zoom_level, cluster_lat, cluster_lon, count(*) AS report_count,
       count(vehicle_id) AS vehicle_count, count(DISTINCT vehicle_id) AS distinct_vehicles,
       round(sum(finite_kmh * 100)::DOUBLE / count(finite_kmh)) / 100 AS avg_speed_kmh
FROM binned
GROUP BY ALL
