-- uses: history
SELECT
    vehicle_id,
    count(*) AS report_count,
    count(*) FILTER (zero_coordinate) AS zero_coordinate_count,
    count(*) FILTER (bad_speed) AS bad_speed_count,
    count(*) FILTER (no_bearing) AS no_bearing_count,
    avg(trust_score) AS mean_trust,
    count(*) FILTER (latitude IS NULL OR longitude IS NULL) AS no_position_count,
    count(vehicle_timestamp) - count(DISTINCT vehicle_timestamp) AS stale_count
FROM history
GROUP BY ALL
