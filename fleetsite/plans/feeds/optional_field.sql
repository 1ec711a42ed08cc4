-- uses: flatten_feed_variant
SELECT
    field,
    field NOT IN ('speed_mps', 'vehicle_label', 'current_status') AS in_schema,
    filled_count,
    entity_count
FROM (
    SELECT
        count(*) AS entity_count,
        count(speed_kmh) AS speed_mps,
        count(COLUMNS(* EXCLUDE (feed_timestamp, vehicle_datetime, feed_datetime, speed_kmh)))
    FROM flatten_feed_variant
) UNPIVOT (filled_count FOR field IN (COLUMNS(* EXCLUDE (entity_count))))
