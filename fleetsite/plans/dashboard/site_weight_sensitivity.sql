-- uses: scored_history
WITH cells AS (
    SELECT density_percent, cluster_lat, cluster_lon, count(*) AS report_count,
           avg(density_percent / 100 * normalized_density + (1 - density_percent / 100) * trust_score)
               AS mean_viability
    FROM (SELECT *, unnest([10, 30, 50, 70, 90]) AS density_percent FROM scored_history WHERE located)
    GROUP BY ALL
), ranked AS (
    SELECT
        density_percent,
        row_number() OVER (
            PARTITION BY density_percent
            ORDER BY round(mean_viability, 6) DESC, report_count DESC, cluster_lat, cluster_lon
        )::INT AS site_rank,
        cluster_lat, cluster_lon, mean_viability
    FROM cells
    QUALIFY site_rank <= 20
)
SELECT ranked.*, standard.site_rank AS default_rank
FROM ranked
LEFT JOIN (FROM ranked WHERE density_percent = 70) standard USING (cluster_lat, cluster_lon)
