-- uses: history
WITH cells AS (
    SELECT route_id, cluster_lat, cluster_lon, count(*) AS report_count,
           sum(finite_kmh * 100)::DOUBLE AS hundredths
    FROM history
    WHERE located AND route_id IS NOT NULL AND finite_kmh > 0
    GROUP BY ALL
), means AS (
    SELECT *, round(hundredths / report_count) / 100 AS avg_speed_kmh,
           round(sum(hundredths) OVER route / sum(report_count) OVER route) / 100 AS route_speed_kmh
    FROM cells
    WINDOW route AS (PARTITION BY route_id)
)
SELECT
    route_id,
    row_number() OVER (
        PARTITION BY route_id ORDER BY avg_speed_kmh, report_count DESC, cluster_lat, cluster_lon
    )::INT AS slow_rank,
    cluster_lat, cluster_lon, report_count, avg_speed_kmh, route_speed_kmh
FROM means
WHERE report_count >= 3
QUALIFY slow_rank <= 5
