-- uses: scored_history
SELECT *, arg_min(avg_speed_kmh, density_band) OVER () - avg_speed_kmh AS speed_drop_kmh
FROM (
    SELECT
        density // 5 * 5 AS density_band,
        count(*) AS report_count,
        count(*) FILTER (finite_kmh >= 0) AS speed_count,
        round((sum(finite_kmh * 100) FILTER (finite_kmh >= 0))::DOUBLE / speed_count) / 100
            AS avg_speed_kmh
    FROM scored_history
    WHERE located
    GROUP BY density_band
)
