-- uses: scored_history
SELECT DISTINCT cluster_lat, cluster_lon, hour_of_day, normalized_density FROM scored_history
