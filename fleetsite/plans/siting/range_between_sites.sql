-- uses: fix_pairs, site_distances
WITH marked AS (
    SELECT vehicle_id, vehicle_timestamp, CASE WHEN is_leg THEN distance_m ELSE 0 END AS leg_m, at_site
    FROM fix_pairs
    JOIN (SELECT latitude, longitude, min(site_m) <= 200 AS at_site FROM site_distances GROUP BY ALL)
        USING (latitude, longitude)
), numbered AS (
    SELECT *,
           sum(at_site::INT) OVER (PARTITION BY vehicle_id ORDER BY vehicle_timestamp) - at_site::INT
               AS stretch
    FROM marked
), stretches AS (
    SELECT vehicle_id, sum(at_site::INT) AS sites, sum(leg_m) / 1000 AS km
    FROM numbered
    GROUP BY vehicle_id, stretch
)
SELECT vehicle_id, sum(sites)::BIGINT AS site_fixes, sum(km) AS distance_km,
       max(km) AS longest_stretch_km
FROM stretches
GROUP BY ALL
