-- uses: ev_viability_hubs
SELECT cluster_lat, cluster_lon, hour_of_day, count(*) AS report_count, count(vehicle_id) AS density,
       count(*) FILTER (isfinite(speed_kmh)) AS speed_count,
       coalesce(sum(try_cast(speed_kmh AS DECIMAL(30, 2))), 0)::DOUBLE AS speed_sum_kmh
FROM ev_viability_hubs
GROUP BY cluster_lat, cluster_lon, hour_of_day
