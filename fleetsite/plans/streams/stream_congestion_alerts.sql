-- uses: history
SELECT area_lat, area_lon, window_start, count(*) AS report_count,
       avg(speed_kmh) AS mean_speed_kmh, min(speed_kmh) AS min_speed_kmh
FROM (
    SELECT *, vehicle_timestamp // 300 * 300 - unnest([0, 300, 600]) AS window_start
    FROM history
    WHERE located AND timed AND finite_kmh > 0
)
GROUP BY ALL
HAVING count(*) >= 3 AND sum(finite_kmh) < 12 * count(*)
