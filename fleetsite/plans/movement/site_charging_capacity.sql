-- uses: dwell_sessions
WITH changes AS (
    SELECT cluster_lat, cluster_lon, moment, sum(change) AS change
    FROM (
        SELECT *, unnest([start_timestamp, end_timestamp]) AS moment, unnest([1, -1]) AS change
        FROM dwell_sessions
    )
    GROUP BY ALL
), levels AS (
    SELECT *, sum(change) OVER cell AS present, lead(moment) OVER cell - moment AS lasts_s
    FROM changes
    WINDOW cell AS (PARTITION BY cluster_lat, cluster_lon ORDER BY moment)
)
SELECT *
FROM (
    SELECT cluster_lat, cluster_lon, count(*) AS dwell_count,
           count(DISTINCT vehicle_id) AS distinct_vehicles, sum(dwell_s)::BIGINT AS total_dwell_s
    FROM dwell_sessions
    GROUP BY ALL
) JOIN (
    SELECT cluster_lat, cluster_lon, (sum(lasts_s) FILTER (present > 0))::BIGINT AS occupied_s,
           max(present)::BIGINT AS peak_vehicles,
           first(moment ORDER BY present DESC, moment) AS peak_timestamp
    FROM levels
    GROUP BY ALL
) USING (cluster_lat, cluster_lon)
