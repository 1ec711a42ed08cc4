-- uses: snapshot_documents
SELECT
    replace(regexp_replace(node.fullkey, '^\$\.|\[\d+\]', '', 'g'), '"', '') AS field_path,
    CASE node.type WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean'
                   WHEN 'NULL' THEN 'null' ELSE 'number' END AS json_kind,
    count(*) AS value_count,
    count(DISTINCT file_name) AS file_count,
    min(file_name) AS first_file,
    max(file_name) AS last_file
FROM snapshot_documents, json_tree(document) node
WHERE node.type NOT IN ('OBJECT', 'ARRAY')
GROUP BY ALL
