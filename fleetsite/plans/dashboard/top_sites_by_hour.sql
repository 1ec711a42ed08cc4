-- uses: scored_history
SELECT
    hour_of_day,
    row_number() OVER (
        PARTITION BY hour_of_day
        ORDER BY round(mean_viability, 6) DESC, report_count DESC, cluster_lat, cluster_lon
    )::INT AS site_rank,
    cluster_lat, cluster_lon, mean_viability, report_count
FROM (
    SELECT hour_of_day, cluster_lat, cluster_lon, avg(ev_viability_prob) AS mean_viability,
           count(*) AS report_count
    FROM scored_history
    WHERE located AND hour_of_day IS NOT NULL
    GROUP BY ALL
)
QUALIFY site_rank <= 5
