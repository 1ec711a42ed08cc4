-- uses: cell_hour_density
SELECT cluster_lat, cluster_lon, hour_of_day, density AS max_density
FROM cell_hour_density
QUALIFY density = max(density) OVER ()
