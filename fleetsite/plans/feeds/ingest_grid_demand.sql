-- uses: accepted_grid_polls
SELECT file_name, poll_id, json_kind, body AS document
FROM accepted_grid_polls
QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY captured_at DESC, poll_id DESC) = 1
