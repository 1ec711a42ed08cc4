-- uses: history
SELECT
    *,
    lead(first_timestamp) OVER (PARTITION BY vehicle_id ORDER BY first_timestamp, start_date, trip_id)
        - last_timestamp AS layover_s
FROM (
    SELECT
        vehicle_id, start_date, trip_id, min(route_id) AS route_id,
        min(vehicle_timestamp) AS first_timestamp, max(vehicle_timestamp) AS last_timestamp,
        count(DISTINCT vehicle_timestamp) AS time_count,
        min(CASE WHEN regexp_full_match(start_date || ' ' || start_time_raw, '\d{8} \d\d:[0-5]\d:[0-5]\d')
                 THEN epoch(try_strptime(start_date, '%Y%m%d'))::BIGINT
                      + start_time_raw[1:2]::INT * 3600 + start_time_raw[4:5]::INT * 60
                      + start_time_raw[7:8]::INT END) AS planned_start
    FROM history
    WHERE timed AND vehicle_id IS NOT NULL AND start_date IS NOT NULL AND trip_id IS NOT NULL
    GROUP BY vehicle_id, start_date, trip_id
)
