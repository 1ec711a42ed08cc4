-- uses: fix_pairs
SELECT vehicle_id, earlier.vehicle_timestamp AS parked_from, vehicle_timestamp AS parked_until,
       gap_s AS parked_s, earlier.cluster_lat AS cluster_lat, earlier.cluster_lon AS cluster_lon
FROM fix_pairs
WHERE gap_s >= 14400 AND distance_m <= 200
