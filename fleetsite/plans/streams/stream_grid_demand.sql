-- uses: accepted_grid_polls
SELECT poll_id, file_name AS snapshot, floor(epoch(captured_at))::BIGINT AS captured_timestamp,
       json_kind, body AS raw
FROM accepted_grid_polls
