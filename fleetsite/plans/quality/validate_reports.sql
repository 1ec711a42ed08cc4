-- uses: history
SELECT
    feed_date,
    CASE
        WHEN vehicle_id IS NULL OR trim(vehicle_id, ' ') = '' THEN 'no_vehicle_id'
        WHEN latitude IS NULL OR longitude IS NULL THEN 'no_position'
        WHEN zero_coordinate THEN 'zero_coordinate'
        WHEN NOT located THEN 'out_of_range'
        WHEN NOT timed THEN 'bad_time'
        WHEN speed_kmh < 0 OR NOT isfinite(speed_kmh) THEN 'bad_speed'
        ELSE 'valid'
    END AS verdict,
    count(*) AS report_count
FROM history
GROUP BY ALL
