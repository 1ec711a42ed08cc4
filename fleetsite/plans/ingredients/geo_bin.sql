-- uses: history
SELECT cluster_lat, cluster_lon, located AS is_located, count(*) AS report_count
FROM history
GROUP BY ALL
