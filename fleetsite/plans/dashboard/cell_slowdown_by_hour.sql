-- uses: history
WITH moving AS (
    FROM history WHERE located AND timed AND finite_kmh > 0
), free_flow AS (
    SELECT cluster_lat, cluster_lon,
           list(speed_kmh ORDER BY speed_kmh)[(85 * count(*) + 99) // 100] AS free_flow_kmh
    FROM moving
    GROUP BY ALL
)
SELECT cluster_lat, cluster_lon, hour_of_day, count(*) AS report_count,
       avg(speed_kmh) AS mean_speed_kmh, free_flow_kmh, avg(speed_kmh / free_flow_kmh) AS speed_ratio
FROM moving
JOIN free_flow USING (cluster_lat, cluster_lon)
GROUP BY ALL
