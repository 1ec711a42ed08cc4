-- uses: scored_history
SELECT *
FROM (
    SELECT 'cell_hour_density' AS table_name, cluster_lat, cluster_lon, hour_of_day,
           count(vehicle_id) AS vehicle_count, normalized_density, NULL::DOUBLE AS avg_speed_kmh
    FROM scored_history
    GROUP BY ALL
    UNION ALL
    SELECT 'traffic_bottlenecks', cluster_lat, cluster_lon, NULL, count(vehicle_id), NULL,
           round(sum(finite_kmh * 100)::DOUBLE / count(finite_kmh)) / 100
    FROM scored_history
    GROUP BY ALL
    UNION ALL
    SELECT 'fleet_density_hourly', NULL, NULL, hour_of_day, count(vehicle_id), NULL, NULL
    FROM scored_history
    GROUP BY ALL
)
