-- uses: history
WITH gaps AS (
    SELECT *, vehicle_timestamp - lag(vehicle_timestamp) OVER in_turn AS gap_s
    FROM history
    WHERE timed AND vehicle_id IS NOT NULL
    WINDOW in_turn AS (PARTITION BY vehicle_id ORDER BY vehicle_timestamp)
), numbered AS (
    SELECT *, count(*) FILTER (gap_s > 900) OVER in_turn AS number
    FROM gaps
    WINDOW in_turn AS (PARTITION BY vehicle_id ORDER BY vehicle_timestamp)
)
SELECT vehicle_id, min(vehicle_timestamp) AS start_timestamp, max(vehicle_timestamp) AS end_timestamp,
       count(*) AS report_count, count(*) FILTER (speed_kmh = 0) AS standing_reports
FROM numbered
GROUP BY vehicle_id, number
