WITH numbered AS (
    SELECT *, generate_subscripts(names, 1)::INT AS column_no
    FROM split_lines JOIN file_headers USING (file_id)
    WHERE accepted AND NOT is_header
)
SELECT file_id, line_no, column_no, names[column_no] AS column_name,
    entries[column_no] AS column_value
FROM numbered
WHERE NOT list_contains(fields, lowered[column_no]) AND column_value IS NOT NULL
