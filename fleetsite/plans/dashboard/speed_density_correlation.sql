-- uses: history
SELECT
    hour_of_day,
    count(*) AS cell_count,
    CASE WHEN min(x) < max(x) THEN regr_slope(y, x) END AS slope_kmh,
    CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(y, x) END AS correlation
FROM (
    SELECT hour_of_day, count(vehicle_id) AS x,
           round((sum(finite_kmh * 100) FILTER (finite_kmh >= 0))::DOUBLE
                 / count(*) FILTER (finite_kmh >= 0)) / 100 AS y
    FROM history
    WHERE located AND timed
    GROUP BY cluster_lat, cluster_lon, hour_of_day
)
WHERE y IS NOT NULL
GROUP BY ALL
