SELECT file_name, strlen(body) AS size_bytes, sha256(body) AS sha256 FROM feed_files
