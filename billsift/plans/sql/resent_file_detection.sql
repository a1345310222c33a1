WITH files AS (
    SELECT file_id, list(line_text ORDER BY line_no) AS content FROM export_lines GROUP BY ALL
)
SELECT file_id, len(content) AS line_count,
    min(file_id) OVER (PARTITION BY content) AS first_file_id, first_file_id <> file_id AS resent
FROM files
