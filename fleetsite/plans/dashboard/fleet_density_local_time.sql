-- uses: history
SELECT isodow(clock)::INT AS day_of_week, hour(clock)::INT AS hour_of_day,
       count(vehicle_id) AS total_active_vehicles, count(DISTINCT vehicle_id) AS distinct_vehicles,
       count(DISTINCT clock::DATE) AS day_count
FROM (
    SELECT vehicle_id, timezone('Europe/Dublin', to_timestamp(vehicle_timestamp)) AS clock
    FROM history
    WHERE timed
)
GROUP BY ALL
