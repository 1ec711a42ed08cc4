-- uses: parkings, grid_demand_series
WITH windows AS (
    SELECT opening.reading_timestamp AS window_start, avg(part.demand_mw) AS mean_demand_mw
    FROM grid_demand_series opening
    JOIN grid_demand_series part
        ON part.reading_timestamp BETWEEN opening.reading_timestamp AND opening.reading_timestamp + 6300
    WHERE (part.reading_timestamp - opening.reading_timestamp) % 900 = 0
    GROUP BY ALL
    HAVING count(*) = 8
)
SELECT vehicle_id, parked_from, parked_until, window_start, mean_demand_mw
FROM parkings
LEFT JOIN windows ON window_start >= parked_from AND window_start + 7200 <= parked_until
QUALIFY row_number() OVER (
    PARTITION BY vehicle_id, parked_from ORDER BY round(mean_demand_mw, 6), window_start
) = 1
