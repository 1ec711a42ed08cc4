-- uses: fix_pairs
SELECT vehicle_id, DATE '1970-01-01' + (vehicle_timestamp // 86400)::INT AS travel_date,
       count(*) AS leg_count, sum(distance_m) / 1000 AS distance_km, sum(gap_s)::BIGINT AS tracked_s
FROM fix_pairs
WHERE is_leg
GROUP BY ALL
