-- uses: fix_pairs
SELECT vehicle_id, min(vehicle_timestamp) AS start_timestamp, max(vehicle_timestamp) AS end_timestamp,
       cluster_lat, cluster_lon, end_timestamp - start_timestamp AS dwell_s, count(*) AS fix_count
FROM (
    SELECT *,
           count(*) FILTER (
               gap_s > 300 OR earlier.cluster_lat <> cluster_lat OR earlier.cluster_lon <> cluster_lon
           ) OVER (PARTITION BY vehicle_id ORDER BY vehicle_timestamp) AS stay
    FROM fix_pairs
)
GROUP BY vehicle_id, stay, cluster_lat, cluster_lon
HAVING dwell_s >= 300
