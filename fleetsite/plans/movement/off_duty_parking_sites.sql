-- uses: parkings
SELECT cluster_lat, cluster_lon, count(*) AS parking_count,
       count(DISTINCT vehicle_id) AS distinct_vehicles, sum(parked_s)::BIGINT AS total_parked_s,
       list(parked_s ORDER BY parked_s)[(count(*) + 1) // 2] AS median_parked_s
FROM parkings
GROUP BY ALL
