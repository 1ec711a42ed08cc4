SELECT source, poll_id, prefix || strftime(captured_at, '%Y%m%d_%H%M%S.json') AS file_name,
       date_trunc('second', captured_at) AS captured_at
FROM (
    SELECT 'feed_polls' AS source, 'transit_vehicles_' AS prefix, poll_id, captured_at FROM feed_polls
    UNION ALL
    SELECT 'grid_polls', 'grid_demand_', poll_id, captured_at FROM grid_polls
)
