-- uses: history
-- Each vehicle's one position per second, beside its previous one.
WITH fixes AS (
    SELECT vehicle_id, vehicle_timestamp, latitude, longitude, cluster_lat, cluster_lon,
           area_lat, area_lon
    FROM history
    WHERE located AND timed AND vehicle_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY vehicle_id, vehicle_timestamp ORDER BY latitude, longitude
    ) = 1
), paired AS (
    SELECT *, lag(fixes) OVER (PARTITION BY vehicle_id ORDER BY vehicle_timestamp) AS earlier
    FROM fixes
)
SELECT
    *,
    vehicle_timestamp - earlier.vehicle_timestamp AS gap_s,
    2 * 6371000 * asin(sqrt(
        sin(radians(latitude - earlier.latitude) / 2) ** 2
        + cos(radians(latitude)) * cos(radians(earlier.latitude))
          * (sin(radians(longitude - earlier.longitude) / 2) ** 2))) AS distance_m,
    CASE WHEN gap_s <= 300 THEN distance_m / gap_s * 3.6 END AS derived_kmh,
    coalesce(derived_kmh <= 130, false) AS is_leg
FROM paired
