-- uses: history, grid_demand_series
SELECT slot_start, coalesce(active, 0) AS total_active_vehicles,
       coalesce(standing, 0) AS standing_reports, demand_mw
FROM (
    SELECT vehicle_timestamp // 900 * 900 AS slot_start, count(vehicle_id) AS active,
           count(vehicle_id) FILTER (speed_kmh = 0) AS standing
    FROM history
    WHERE timed
    GROUP BY ALL
) FULL JOIN (
    SELECT floor(reading_timestamp / 900)::BIGINT * 900 AS slot_start,
           arg_min(demand_mw, reading_timestamp) AS demand_mw
    FROM grid_demand_series
    GROUP BY ALL
) USING (slot_start)
