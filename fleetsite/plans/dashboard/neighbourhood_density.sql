-- uses: history
WITH cells AS (
    SELECT cluster_lat, cluster_lon, round(cluster_lat * 1000) AS y, round(cluster_lon * 1000) AS x,
           count(vehicle_id) AS vehicle_count, list(DISTINCT vehicle_id) AS vehicles
    FROM history
    WHERE located
    GROUP BY ALL
)
SELECT
    own.cluster_lat,
    own.cluster_lon,
    own.vehicle_count,
    count(*)::INT AS block_cells,
    sum(near.vehicle_count)::BIGINT AS block_count,
    len(list_distinct(flatten(list(near.vehicles)))) AS block_vehicles,
    min((-near.vehicle_count, near.y, near.x)) = min((-own.vehicle_count, own.y, own.x)) AS is_peak
FROM cells own
JOIN cells near ON near.y BETWEEN own.y - 1 AND own.y + 1 AND abs(near.x - own.x) <= 1
GROUP BY ALL
