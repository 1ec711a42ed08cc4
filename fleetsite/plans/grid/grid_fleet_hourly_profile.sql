-- uses: history, grid_demand_series
SELECT
    hour_of_day,
    coalesce(active, 0) AS total_active_vehicles,
    coalesce(standing, 0) AS standing_reports,
    coalesce(readings, 0) AS reading_count,
    mean_demand_mw,
    peak_demand_mw,
    mean_demand_mw / nullif(max(mean_demand_mw) OVER (), 0) AS relative_demand
FROM (SELECT range::INT AS hour_of_day FROM range(24))
LEFT JOIN (
    SELECT hour_of_day, count(vehicle_id) AS active, count(vehicle_id) FILTER (speed_kmh = 0) AS standing
    FROM history
    WHERE timed
    GROUP BY ALL
) USING (hour_of_day)
LEFT JOIN (
    SELECT (reading_timestamp // 3600 % 24)::INT AS hour_of_day, count(*) AS readings,
           avg(demand_mw) AS mean_demand_mw, max(demand_mw) AS peak_demand_mw
    FROM grid_demand_series
    GROUP BY ALL
) USING (hour_of_day)
