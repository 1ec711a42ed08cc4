-- uses: history, rank_charging_sites
-- The distance from every located position to every top site.
SELECT
    latitude, longitude, site_rank, cluster_lat, cluster_lon,
    2 * 6371000 * asin(least(1, sqrt(
        sin(radians(latitude - cluster_lat) / 2) ** 2
        + cos(radians(latitude)) * cos(radians(cluster_lat))
          * (sin(radians(longitude - cluster_lon) / 2) ** 2)))) AS site_m
FROM (SELECT DISTINCT latitude, longitude FROM history WHERE located), rank_charging_sites
