-- uses: scored_history
SELECT
    cluster_lat, cluster_lon, hour_of_day, density,
    count(DISTINCT vehicle_id) AS distinct_vehicles,
    normalized_density,
    CASE WHEN normalized_density >= 2 / 3 THEN 'high'
         WHEN normalized_density >= 1 / 3 THEN 'medium' ELSE 'low' END AS tier
FROM scored_history
WHERE located
GROUP BY ALL
