-- uses: history
SELECT
    *,
    coalesce(density / nullif(max(density) OVER (), 0), 0) AS normalized_density,
    least(0.7 * normalized_density + 0.3 * trust_score, 1) AS ev_viability_prob
FROM (
    SELECT *, count(vehicle_id) OVER (PARTITION BY cluster_lat, cluster_lon, hour_of_day) AS density
    FROM history
)
