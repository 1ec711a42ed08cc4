-- uses: fix_pairs
SELECT earlier.area_lat AS from_lat, earlier.area_lon AS from_lon, area_lat AS to_lat,
       area_lon AS to_lon, count(*) AS leg_count, count(DISTINCT vehicle_id) AS distinct_vehicles,
       avg(gap_s) AS mean_seconds
FROM fix_pairs
WHERE is_leg AND (earlier.area_lat <> area_lat OR earlier.area_lon <> area_lon)
GROUP BY ALL
