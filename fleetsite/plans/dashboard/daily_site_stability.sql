-- uses: history
WITH counted AS (
    SELECT *,
           count(vehicle_id) OVER (PARTITION BY report_date, cluster_lat, cluster_lon, hour_of_day)
               AS density
    FROM history
    WHERE timed
), scaled AS (
    SELECT *, coalesce(density / nullif(max(density) OVER (PARTITION BY report_date), 0), 0) AS share
    FROM counted
), ranked AS (
    SELECT
        report_date, cluster_lat, cluster_lon,
        avg(0.7 * share + 0.3 * trust_score) AS viability,
        row_number() OVER (
            PARTITION BY report_date
            ORDER BY round(viability, 6) DESC, count(*) DESC, cluster_lat, cluster_lon
        )::INT AS site_rank
    FROM scaled
    WHERE located
    GROUP BY report_date, cluster_lat, cluster_lon
)
SELECT cluster_lat, cluster_lon, count(*) AS days_in_top, min(site_rank) AS best_rank,
       max(site_rank) AS worst_rank, avg(viability) AS mean_viability,
       min(report_date) AS first_date, max(report_date) AS last_date
FROM ranked
WHERE site_rank <= 20
GROUP BY ALL
