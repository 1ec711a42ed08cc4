-- uses: history
SELECT cluster_lat, cluster_lon, hour_of_day, count(*) AS report_count, count(vehicle_id) AS density
FROM history
GROUP BY ALL
