-- Each *.json file with its parsed body, or null if that is not one JSON object.
SELECT
    file_name,
    body,
    CASE WHEN json_type(try_cast(body AS JSON)) = 'OBJECT' THEN try_cast(body AS JSON) END AS document
FROM feed_files
WHERE ends_with(file_name, '.json')
