-- uses: scored_history
SELECT
    cluster_lat,
    cluster_lon,
    count(*) AS report_count,
    count(DISTINCT vehicle_id) AS distinct_vehicles,
    round(sum(finite_kmh * 100)::DOUBLE / count(finite_kmh)) / 100 AS avg_speed_kmh,
    max(density) AS peak_density,
    avg(ev_viability_prob) AS mean_viability,
    max(ev_viability_prob) AS max_viability
FROM scored_history
WHERE located
GROUP BY ALL
