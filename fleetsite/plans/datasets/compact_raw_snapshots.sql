SELECT
    coalesce(try_strptime(regexp_extract(file_name, '^transit_vehicles_(\d{8}_\d{6})\.json$', 1),
                          '%Y%m%d_%H%M%S'), modified_at)::DATE AS capture_date,
    count(*) AS file_count,
    count(DISTINCT body) AS distinct_bodies,
    sum(strlen(body))::BIGINT AS body_bytes,
    min(file_name) AS first_file,
    max(file_name) AS last_file
FROM feed_files
GROUP BY ALL
