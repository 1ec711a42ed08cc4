SELECT nullif(start_date, '') AS start_date, count(*) AS report_count,
       count(DISTINCT vehicle_id) AS distinct_vehicles, min(vehicle_timestamp) AS first_timestamp,
       max(vehicle_timestamp) AS last_timestamp
FROM vehicle_reports
GROUP BY ALL
