-- uses: history
SELECT
    cluster_lat, cluster_lon, hour_of_day, density, visit_count,
    coalesce(visit_count / nullif(max(visit_count) OVER (), 0), 0) AS normalized_visits,
    mean_trust,
    0.7 * normalized_visits + 0.3 * mean_trust AS visit_viability
FROM (
    SELECT cluster_lat, cluster_lon, hour_of_day, count(vehicle_id) AS density,
           count(DISTINCT (vehicle_id, report_date)) FILTER (vehicle_id IS NOT NULL) AS visit_count,
           avg(trust_score) AS mean_trust
    FROM history
    WHERE located AND timed
    GROUP BY ALL
)
