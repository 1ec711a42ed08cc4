-- uses: history, grid_demand_series
SELECT cluster_lat, cluster_lon, count(*) AS standing_reports, count(megawatts) AS matched_reports,
       avg(megawatts) AS mean_demand_mw, max(megawatts) AS peak_demand_mw
FROM (
    SELECT *, CASE WHEN vehicle_timestamp - reading_timestamp <= 3600 THEN demand_mw END AS megawatts
    FROM (FROM history WHERE located AND timed AND speed_kmh = 0)
    ASOF LEFT JOIN grid_demand_series ON vehicle_timestamp >= reading_timestamp
)
GROUP BY ALL
