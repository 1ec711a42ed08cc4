-- uses: accepted_grid_polls
WITH elements AS (
    SELECT poll_id, captured_at, unnest(items) AS item, generate_subscripts(items, 1) AS place
    FROM (SELECT *, json_extract(document, '$.rows[*]') AS items FROM accepted_grid_polls)
), readings AS (
    SELECT
        *,
        epoch(try_strptime(regexp_extract(item ->> '$.time', '^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ$'),
                           '%Y-%m-%dT%H:%M:%SZ'))::BIGINT AS reading_timestamp,
        try_cast(item ->> '$.demand_mw' AS DOUBLE) AS megawatts
    FROM elements
)
SELECT
    reading_timestamp,
    first(megawatts ORDER BY captured_at DESC, poll_id DESC, place DESC) AS demand_mw,
    first(poll_id ORDER BY captured_at DESC, poll_id DESC) AS poll_id,
    count(*) AS reading_count,
    count(DISTINCT megawatts) AS value_count
FROM readings
WHERE reading_timestamp IS NOT NULL AND isfinite(megawatts)
GROUP BY reading_timestamp
