-- uses: fix_pairs
SELECT vehicle_id, vehicle_timestamp, latitude, longitude, gap_s, distance_m, derived_kmh,
       coalesce(derived_kmh > 130, false) AS is_jump
FROM fix_pairs
