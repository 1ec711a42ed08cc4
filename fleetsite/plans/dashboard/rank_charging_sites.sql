-- uses: site_map
SELECT
    row_number() OVER (
        ORDER BY round(mean_viability, 6) DESC, report_count DESC, cluster_lat, cluster_lon
    )::INT AS site_rank,
    cluster_lat, cluster_lon, mean_viability, report_count, distinct_vehicles
FROM site_map
QUALIFY site_rank <= 20
