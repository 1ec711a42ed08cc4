-- uses: snapshot_reports
WITH counted AS (
    SELECT *, count(vehicle_id) OVER (PARTITION BY cluster_lat, cluster_lon, hour_of_day) AS density
    FROM snapshot_reports
), scaled AS (
    SELECT *, coalesce(density / nullif(max(density) OVER (), 0), 0) AS normalized FROM counted
)
SELECT source, cluster_lat, cluster_lon, count(*) AS report_count, max(density) AS peak_density,
       avg(trust_score) AS mean_trust, avg(0.7 * normalized + 0.3 * trust_score) AS mean_viability
FROM scaled
GROUP BY ALL
