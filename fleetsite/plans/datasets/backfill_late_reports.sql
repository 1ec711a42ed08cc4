-- uses: history
SELECT *, max(added_count) OVER (PARTITION BY report_date) > 0 AS day_rewritten
FROM (
    SELECT report_date, cluster_lat, cluster_lon, count(*) AS report_count,
           count(DISTINCT vehicle_id) AS distinct_vehicles,
           count(*) FILTER (feed_timestamp >= 1731283200) AS added_count
    FROM history
    WHERE located AND timed
    GROUP BY ALL
)
