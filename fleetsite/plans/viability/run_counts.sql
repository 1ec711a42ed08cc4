-- uses: transform_and_load
SELECT table_name, row_count FROM transform_and_load
