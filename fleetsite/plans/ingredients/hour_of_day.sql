-- uses: history
SELECT
    hour_of_day,
    CASE WHEN hour_of_day IS NOT NULL
         THEN hour(timezone('Europe/Dublin', to_timestamp(vehicle_timestamp)))::INT END AS local_hour,
    count(*) AS report_count
FROM history
GROUP BY ALL
