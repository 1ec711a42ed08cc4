-- uses: scored_history
SELECT feed_timestamp, entity_id, vehicle_id, vehicle_timestamp, speed_kmh, trust_score,
       hour_of_day, cluster_lat, cluster_lon, density, normalized_density, ev_viability_prob
FROM scored_history
