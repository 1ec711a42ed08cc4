-- uses: stream_vehicle_positions
SELECT * EXCLUDE (file_name) FROM stream_vehicle_positions
