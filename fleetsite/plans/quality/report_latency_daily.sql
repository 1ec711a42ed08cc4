-- uses: history
SELECT
    feed_date,
    count(*) AS report_count,
    count(*) FILTER (lag_s < 0) AS future_count,
    count(*) FILTER (lag_s > 600) AS late_count,
    list(lag_s ORDER BY lag_s)[(50 * count(*) + 99) // 100] AS median_lag_s,
    list(lag_s ORDER BY lag_s)[(95 * count(*) + 99) // 100] AS p95_lag_s,
    max(lag_s) AS max_lag_s
FROM (
    SELECT feed_date, feed_timestamp - vehicle_timestamp AS lag_s
    FROM history
    WHERE timed AND feed_date IS NOT NULL
)
GROUP BY ALL
