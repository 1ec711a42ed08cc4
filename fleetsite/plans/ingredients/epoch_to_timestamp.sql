SELECT feed_datetime, min(measured) AS first_measured, max(measured) AS last_measured,
       count(*) - count(measured) AS untimed_reports
FROM (
    SELECT
        CASE WHEN feed_timestamp BETWEEN 0 AND 253402300799
             THEN make_timestamp(feed_timestamp * 1000000) END AS feed_datetime,
        CASE WHEN vehicle_timestamp BETWEEN 0 AND 253402300799
             THEN make_timestamp(vehicle_timestamp * 1000000) END AS measured
    FROM vehicle_reports
)
GROUP BY ALL
