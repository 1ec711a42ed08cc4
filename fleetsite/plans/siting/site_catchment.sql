-- uses: site_distances
WITH nearest AS (
    SELECT latitude, longitude, round(site_m) AS metres,
           CASE WHEN metres <= 1000 THEN site_rank ELSE 0 END AS served_by
    FROM site_distances
    QUALIFY row_number() OVER (PARTITION BY latitude, longitude ORDER BY metres, site_rank) = 1
)
SELECT served_by AS site_rank, site.cluster_lat, site.cluster_lon, count(*) AS report_count,
       count(DISTINCT vehicle_id) AS distinct_vehicles, count(DISTINCT route_id) AS distinct_routes,
       avg(metres) AS mean_distance_m
FROM history
JOIN nearest USING (latitude, longitude)
LEFT JOIN rank_charging_sites site ON site.site_rank = served_by
GROUP BY ALL
